"""Draining paged HTTP endpoints for many requests at once.

Each row of a requests DataFrame is one request. ``read_paged`` spreads the requests over
tasks (``mapInPandas``) and, per request, calls the caller's ``fetch`` page after page:
by page number until the page says it is the last one, or by offset until a page comes
back short. Server errors are retried a bounded number of times with back-off. The result
has one row per fetched page: the request key, the page number and the raw body, ready
for ``from_json``. The transport (``fetch``) is an argument, so credentials and clients
stay with the caller.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


class ServerError(Exception):
    """A retryable failure of the endpoint (for example an HTTP 5xx answer)."""


def _with_retries(call: Callable[[], str], retries: int, backoff: float) -> str:
    for attempt in range(retries + 1):
        try:
            return call()
        except ServerError:
            if attempt == retries:
                raise
            time.sleep(backoff * (2**attempt))
    raise AssertionError("unreachable")


class IncompletePages(RuntimeError):
    """A request's pages could not be read to the end; no partial result is returned."""


def read_paged(
    requests: DataFrame,
    fetch: Callable[[dict, int], str],
    key: str = "request_id",
    paging: str = "number",
    page_size: int = 100,
    retries: int = 5,
    backoff: float = 0.5,
    max_pages: int = 1_000_000,
    tasks: int | None = None,
) -> DataFrame:
    """One row (key, page, body) per page fetched for each request.

    ``paging='number'``: ``fetch(request, page_number)`` until the body's ``lastPage`` is
    true. ``paging='offset'``: ``fetch(request, offset)`` until a page has fewer than
    ``page_size`` elements (a JSON array, or an object whose ``items`` is one).
    """
    if paging not in ("number", "offset"):
        raise ValueError("paging must be 'number' or 'offset'")
    n = tasks or requests.sparkSession.sparkContext.defaultParallelism

    def drain(batches):
        for pdf in batches:
            for req in pdf.to_dict("records"):
                out = []
                page = 0
                while True:
                    if page >= max_pages:
                        raise IncompletePages(f"{req[key]}: no last page within {max_pages} pages")
                    arg = page if paging == "number" else page * page_size
                    body = _with_retries(lambda: fetch(req, arg), retries, backoff)
                    out.append((req[key], page, body))
                    page += 1
                    try:
                        doc = json.loads(body)
                    except ValueError as exc:
                        raise IncompletePages(f"{req[key]}: page {page - 1} is not valid JSON") from exc
                    if paging == "number":
                        if not isinstance(doc, dict) or not isinstance(doc.get("lastPage"), bool):
                            raise IncompletePages(f"{req[key]}: page {page - 1} doesn't say whether it is the last")
                        if doc["lastPage"]:
                            break
                    else:
                        items = doc if isinstance(doc, list) else (doc.get("items") if isinstance(doc, dict) else None)
                        if not isinstance(items, list):
                            raise IncompletePages(f"{req[key]}: page {page - 1} has no list of items")
                        if len(items) < page_size:
                            break
                # One request's pages at a time, so memory holds one drained request.
                yield pd.DataFrame(out, columns=[key, "page", "body"])

    key_type = requests.schema[key].dataType.simpleString()
    return requests.repartition(n).mapInPandas(drain, schema=f"{key} {key_type}, page int, body string")
