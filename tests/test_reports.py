"""Report pages: parsing, merging parts in layout order, rejecting incomplete runs."""

import datetime as dt
import json

from lakewright.sources import report_pages as rp

D = dt.date


def page(rows, number, total, last):
    return json.dumps({"totalPages": total, "lastPage": last, "number": number, "unknownKey": 1,
                       "rows": [{"itemId": "1", "value": w, "data": d} for w, d in rows]})


def pages_df(spark, pages):
    return spark.createDataFrame(pages, "run_id string, report string, part_no int, page_no int, fetched_at timestamp, body string")


def test_merge_two_parts(spark):
    t = dt.datetime(2024, 3, 1)
    # Made-up report answers: a deck run whose second part has a week the first lacks.
    pages = [
        ("r1", "gtm_deck", 0, 0, t, page([("Jan 7, 2024", [5])], 0, 1, True)),
        ("r1", "gtm_deck", 1, 0, t, page([("Jan 7, 2024", [2, 2, 2, 2, 2, 2]), ("Jan 14, 2024", [3, 3, 3, 3, 3, 3])], 0, 1, True)),
        ("r1", "gtm_deck", 1, 0, t, page([("Jan 7, 2024", [2, 2, 2, 2, 2, 2]), ("Jan 14, 2024", [3, 3, 3, 3, 3, 3])], 0, 1, True)),
    ]
    merged = rp.merge_report_parts(rp.flatten_report_pages(pages_df(spark, pages))).collect()
    assert [(r.week, r.metrics) for r in merged] == [
        (D(2024, 1, 7), [5, 2, 2, 2, 2, 2, 2] + [None] * 7),
        (D(2024, 1, 14), [None, 3, 3, 3, 3, 3, 3] + [None] * 7),
    ]


def test_invalid_and_incomplete_runs_are_quarantined(spark):
    t = dt.datetime(2024, 3, 1)
    good = page([("Jan 7, 2024", [1, 1])], 0, 2, False)
    rest = [(i, page([("Jan 7, 2024", [i] * n)], 0, 1, True)) for i, n in enumerate([2, 6, 2, 2, 2], 1)]
    pages = [(run, "web_marketing_tracker", i, 0, t, body) for run in ("ok", "bad_json", "gap") for i, body in rest]
    pages += [("no_part", "web_marketing_tracker", i, 0, t, body) for i, body in rest]
    pages += [
        ("ok", "web_marketing_tracker", 0, 0, t, good),
        ("ok", "web_marketing_tracker", 0, 1, t, page([("Jan 14, 2024", [4, 4])], 1, 2, True)),
        ("bad_json", "web_marketing_tracker", 0, 0, t, good[:-10]),
        ("gap", "web_marketing_tracker", 0, 0, t, good),
    ]
    merged, quarantine = rp.load_report_runs(pages_df(spark, pages))
    assert {r.run_id for r in merged.collect()} == {"ok"}
    reasons = {r.run_id: r.reason for r in quarantine.collect()}
    assert reasons == {"bad_json": "invalid page body", "gap": "incomplete page sequence", "no_part": "missing part"}
    assert len(merged.collect()[0].metrics) == 16
