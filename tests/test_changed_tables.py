"""Jobs on tables whose days differ in columns and types, and jobs that were stopped."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from lakewright import storage
from lakewright.dates import Days
from lakewright.functions.casts import lenient_cast
from lakewright.plans import commit, migrate
from lakewright.sources.exports import assemble_export_chunks
from lakewright.sources.paged import IncompletePages, read_paged
from lakewright.sources.partitions import list_ymd_partitions, scan_partitions, scan_ymd_partitions
from lakewright.sources.report_pages import load_report_runs
from lakewright.sources.sinks import write_lines

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


@pytest.fixture()
def changed(spark, scratch):
    """Day 2 has another column than day 1, day 3 another type."""
    root = f"{scratch}/changed"
    spark.createDataFrame([(1, 1.0), (1, 1.0)], "id long, n double").write.parquet(f"{root}/dt=2024-01-01")
    spark.createDataFrame([(2, 2.0, 7), (2, 2.0, 8)], "id long, n double, extra long").write.parquet(f"{root}/dt=2024-01-02")
    spark.createDataFrame([(3, 3)], "id long, n long").write.parquet(f"{root}/dt=2024-01-03")
    return root


def rows(df):
    return sorted(((r.id, r.n, r.extra) for r in df.collect()), key=str)


ALL = [(1, 1.0, None), (1, 1.0, None), (2, 2.0, 7), (2, 2.0, 8), (3, 3.0, None)]


def legacy(spark, root, day, sessions, padded=False):
    data = spark.createDataFrame([(s, "1", "2024-01-01 00:00:00") for s in sessions], "sessionid string, userid string, starttime string")
    data.write.mode("overwrite").parquet(f"{root}/year=2024/month={'01' if padded else '1'}/day={day}")


def test_padded_and_plain_directories_of_one_day(spark, scratch):
    legacy(spark, scratch, 5, ["1"])
    legacy(spark, scratch, 5, ["2"], padded=True)
    assert len(list_ymd_partitions(spark, scratch)[dt.date(2024, 1, 5)]) == 2
    assert scan_ymd_partitions(spark, scratch, Days()).count() == 2


CASTS = {"sessionid": "bigint", "userid": "bigint"}


def test_resumed_migration_registers_days_swapped_before_the_stop(spark, scratch, monkeypatch):
    for day in (1, 2):
        legacy(spark, f"{scratch}/old", day, [str(day)])
    with monkeypatch.context() as m:
        m.setattr(commit, "register_partitions", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            migrate.migrate_legacy_table(spark, f"{scratch}/old", f"{scratch}/new", Days.listed([DAYS[0]]), CASTS, table="resumed_calls")
    try:
        out = migrate.migrate_legacy_table(spark, f"{scratch}/old", f"{scratch}/new", Days(), CASTS, table="resumed_calls", resume=True)
        assert out.skipped == DAYS[:1] and out.days == DAYS[1:2]
        assert sorted(r.sessionid for r in spark.table("resumed_calls").collect()) == [1, 2]
    finally:
        spark.sql("DROP TABLE IF EXISTS resumed_calls")


def test_corrected_day_leaves_the_quarantine(spark, scratch):
    old, new, aside = (f"{scratch}/{x}" for x in ("old", "new", "aside"))
    legacy(spark, old, 1, ["1", "x"])
    migrate.migrate_with_quarantine(spark, old, new, aside, Days(), CASTS)
    assert scan_partitions(spark, aside, Days()).count() == scan_partitions(spark, new, Days()).count() == 1
    legacy(spark, old, 1, ["1", "2"])
    migrate.migrate_with_quarantine(spark, old, new, aside, Days(), CASTS)
    assert scan_partitions(spark, aside, Days()).count() == 0 and scan_partitions(spark, new, Days()).count() == 2


def test_exports_are_replaced_completely(spark, scratch):
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "part string, line string")
    write_lines(df, f"{scratch}/out", split_by=["part"])
    write_lines(df.where("part = 'a'"), f"{scratch}/out", split_by=["part"])
    assert [r.part for r in spark.read.text(f"{scratch}/out").collect()] == ["a"]


def test_casts_trim_all_white_space(spark):
    df = spark.createDataFrame([("\t5",), ("5\t",), ("5\n",), ("5 5",)], "x string")
    assert [r[0] for r in df.select(lenient_cast(df.x, "int")).collect()] == [5, 5, 5, None]
    assert [r[0] for r in df.select(lenient_cast(df.x, "double")).collect()] == [5.0, 5.0, 5.0, None]


@pytest.mark.parametrize("body", ["{", "{}", "[1]"])
def test_unreadable_page_fails_the_request(spark, body):
    requests = spark.createDataFrame([("r",)], "request_id string")
    pages = [json.dumps({"lastPage": False}), body]  # a made-up endpoint
    with pytest.raises(Exception, match=IncompletePages.__name__):
        read_paged(requests, lambda r, page: pages[page]).collect()


def test_unknown_reports_are_quarantined(spark):
    def part(run, report, number, data):
        body = {"totalPages": 1, "number": 0, "lastPage": True, "rows": [{"itemId": "1", "value": "Jan 7, 2024", "data": data}]}
        return (run, report, number, 0, json.dumps(body))

    rest = [(1, [1] * 6), (2, [1]), (3, [1] * 6)]
    pages = [part(run, "gtm_deck", *p) for run in ("good", "wide") for p in rest]
    pages += [part("good", "gtm_deck", 0, [1]), part("wide", "gtm_deck", 0, [1, 2]), part("new", "new_report", 0, [1])]
    merged, aside = load_report_runs(spark.createDataFrame(pages, "run_id string, report string, part_no int, page_no int, body string"))
    assert [r.run_id for r in merged.collect()] == ["good"]
    assert {r.run_id: r.reason for r in aside.collect()} == dict.fromkeys(["wide", "new"], "not in the report's layout")


def test_marker_files_are_replaced_in_one_step(spark, scratch):
    for text in ("first", "second"):
        storage.write_text(spark, f"{scratch}/marks/high", text)
        assert storage.read_text(spark, f"{scratch}/marks/high") == text
    assert storage.list_children(spark, f"{scratch}/marks", dirs_only=False) == ["high"]
