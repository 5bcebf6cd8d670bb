"""Adding the fields of one Python function to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_ROWS = 1_000
_RESULT = "__lakewright_result"
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def column(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def bound_batches(spark: SparkSession) -> None:
    """Hand Python at most 1,000 rows at a time in this session, since texts may be long.

    A smaller number that the session already has stays.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def with_fields(
    df: DataFrame, inputs: list[Column], schema: str, function: Callable[[Iterator], Iterator[pd.DataFrame]]
) -> DataFrame:
    """``df`` plus the fields of ``schema`` that ``function`` computes from ``inputs``.

    Only the inputs travel to Python. Fields replace columns of the same name. The
    function counts as non-deterministic so that a later filter never runs it twice.
    """
    bound_batches(df.sparkSession)
    fields = StructType.fromDDL(schema).fieldNames()
    udf = F.pandas_udf(function, schema).asNondeterministic()
    taken = {f.lower() for f in fields}
    kept = [column(c) for c in df.columns if c.lower() not in taken]
    out = df.select(*kept, udf(*inputs).alias(_RESULT))
    return out.select(*[column(c) for c in df.columns if c.lower() not in taken], *[F.col(f"{_RESULT}.{f}") for f in fields])


def keep_where(docs: DataFrame, text: str, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs``, unchanged, for which ``condition`` holds on what ``judge`` adds.

    ``judge`` gets the text as column ``text`` and no other, so no name can clash.
    """
    packed = docs.select(F.struct(*map(column, docs.columns)).alias("__row"), column(text).alias("text"))
    return judge(packed).where(condition).select("__row.*")


_worker_state: dict[str, object] = {}


def once_per_worker(key: str, build: Callable[[], object]) -> object:
    """The object ``build`` makes, kept by this Python worker until another key is asked for."""
    if key not in _worker_state:
        _worker_state.clear()
        _worker_state[key] = build()
    return _worker_state[key]
