"""Comparing rows by hashes, so that only a few bytes of each row travel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.timefns import midnight


def row_hash(columns: Sequence[str]) -> Column:
    """Two hashes, 96 bits, of the values of ``columns``; nulls equal nulls and NaN equals NaN.

    The hash functions pass over nulls, so each column's null flag is hashed as well.
    """
    values = [F.col(c) for c in columns]
    flags = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *flags).alias("x"), F.hash(*flags, *values).alias("y"))


def daily_differences(expected: DataFrame, target: DataFrame, day: str = "dt") -> DataFrame:
    """Per day found on either side, how two tables differ as multisets of rows.

    Each row is the counterpart of at most one equal row, so repeats must match in number.
    Columns: the day, expected_rows, target_rows, missing_rows (expected without a
    counterpart), extra_rows (in the target without one) and restore, whether they differ.
    Target columns are compared by name, as the expected types; a missing one counts as null.
    """
    names = [c for c in expected.columns if c != day]
    have = {c.lower() for c in target.columns}
    aligned = target.select(day, *[(F.col(c) if c.lower() in have else F.lit(None)).cast(expected.schema[c].dataType).alias(c) for c in names])

    def counted(rows: DataFrame, wanted: int) -> DataFrame:
        return rows.select(day, row_hash(names).alias("row"), F.lit(wanted).alias("wanted"), F.lit(1 - wanted).alias("found"))

    both = counted(expected, 1).unionByName(counted(aligned, 0)).groupBy(day, "row.x", "row.y")
    both = both.agg(F.sum("wanted").alias("wanted"), F.sum("found").alias("found"))
    more = F.col("wanted") - F.col("found")
    out = both.groupBy(day).agg(
        F.sum("wanted").alias("expected_rows"),
        F.sum("found").alias("target_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("extra_rows"),
    )
    return out.withColumn("restore", (F.col("missing_rows") > 0) | (F.col("extra_rows") > 0))


def snapshot_changes(snapshots: DataFrame, key: str, day: str = "dt") -> DataFrame:
    """The change log of daily snapshots: each key inserted, updated or deleted from one
    existing day to the next.

    Rows with equal key and day are copies and count once. Returns the columns of the later
    day's row, for a deletion of the earlier one, then operation (I, U or D), both ingestion
    times at midnight UTC of the later day, and that day. Keys are matched by hashes alone;
    whole rows are read again only for what changed.
    """
    columns = [c for c in snapshots.columns if c != day]
    # One row per day of the table, so a single task can order them.
    days = snapshots.select(F.col(day).alias("now")).distinct()
    order = Window.orderBy("now")
    days = days.select("now", F.lead("now").over(order).alias("next"), F.lag("now").over(order).alias("last"))

    rows = snapshots.select(F.col(key).alias("key"), F.col(day).alias("now"), row_hash(columns).alias("row"))
    later = rows.select("key", "now", F.col("row").alias("new"), F.lit(None).cast(rows.schema["row"].dataType).alias("old"))
    earlier = rows.join(days.where("next IS NOT NULL"), "now").select("key", F.col("next").alias("now"), F.lit(None).cast(rows.schema["row"].dataType).alias("new"), F.col("row").alias("old"))
    sides = later.unionByName(earlier).groupBy("key", "now").agg(*[F.max(f"{s}.{h}").alias(f"{s}_{h}") for s in ("new", "old") for h in ("x", "y")])
    operation = (
        F.when(F.col("old_x").isNull(), "I")
        .when(F.col("new_x").isNull(), "D")
        .when((F.col("old_x") != F.col("new_x")) | (F.col("old_y") != F.col("new_y")), "U")
    )
    changed = sides.select("key", "now", operation.alias("operation")).where("operation IS NOT NULL")
    changed = changed.join(days, "now").select("key", F.when(F.col("operation") == "D", F.col("last")).otherwise(F.col("now")).alias("source"), "operation", "now")

    whole = snapshots.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), F.col(day).alias("source"))
    found = changed.join(whole, ["key", "source"]).dropDuplicates(["key", "now"])
    stamp = midnight(F.col("now"))
    return found.select("row.*", "operation", stamp.alias("ts_inserted_to_kafka"), stamp.alias("ts_read_from_kafka"), F.col("now").alias(day))
