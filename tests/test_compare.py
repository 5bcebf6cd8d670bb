"""Comparing versions of a table: change logs of snapshots and multisets of rows."""

import datetime as dt

from lakewright.operators.compare import daily_differences, snapshot_changes

D = [dt.date(2024, 1, d) for d in range(1, 6)]
NAN = float("nan")


def test_change_log_replays_to_every_snapshot(spark):
    rows = [
        (1, "a", NAN, D[0]), (1, "a", NAN, D[0]), (2, None, 1.0, D[0]), (3, "c", None, D[0]),
        (1, "a", NAN, D[1]), (2, "", 1.0, D[1]), (4, None, None, D[1]),
        (2, None, 1.0, D[3]), (4, "x", None, D[3]), (3, "c", None, D[3]),  # no snapshot on the third day
    ]
    df = spark.createDataFrame(rows, "id int, name string, n double, dt date")
    log = snapshot_changes(df, "id").collect()
    assert sorted((r.dt, r.operation, r.id) for r in log) == [
        (D[0], "I", 1), (D[0], "I", 2), (D[0], "I", 3),
        (D[1], "D", 3), (D[1], "I", 4), (D[1], "U", 2),
        (D[3], "D", 1), (D[3], "I", 3), (D[3], "U", 2), (D[3], "U", 4),
    ]
    state = {}
    for day in (D[0], D[1], D[3]):
        for r in [r for r in log if r.dt == day]:
            if r.operation == "D":
                assert str(state.pop(r.id)) == str((r.id, r.name, r.n))
            else:
                state[r.id] = (r.id, r.name, r.n)
        assert {str(v) for v in state.values()} == {str(r[:3]) for r in rows if r[3] == day}
    assert log[0].ts_read_from_kafka == dt.datetime.combine(log[0].dt, dt.time())
    assert snapshot_changes(df.limit(0), "id").count() == 0


def test_repeats_nulls_and_nan_are_matched_in_number(spark):
    expected = [(1, None, NAN, D[0])] * 3 + [(None, 1, 1.0, D[1]), (5, 5, 5.0, D[2])]
    found = [(1, None, NAN, D[0])] * 2 + [(1, None, 1.0, D[1]), (5, 5, 5.0, D[2]), (6, 6, 6.0, D[3])]
    frames = [spark.createDataFrame(rows, "a int, b int, c double, dt date") for rows in (expected, found)]
    out = {r.dt: tuple(r)[1:] for r in daily_differences(*frames).collect()}
    assert out == {D[0]: (3, 2, 1, 0, True), D[1]: (1, 1, 1, 1, True), D[2]: (1, 1, 0, 0, False), D[3]: (0, 1, 0, 1, True)}
