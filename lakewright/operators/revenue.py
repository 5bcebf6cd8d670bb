"""Recurring revenue of licenses: how it moves between snapshots, and what bundles earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.session import cut_lineage


def usd() -> Column:
    """Monthly recurring revenue of a license row in US dollars."""
    return F.col("mrr") * F.col("exchange_rate").cast("double")


def revenue_changes(snapshots: DataFrame) -> DataFrame:
    """Per snapshot day: opening, new, expanded, reduced, lost and closing revenue in US dollars.

    Days are compared with the snapshot before, however long ago. A license whose revenue is
    unknown on a day (null or NaN) keeps the last one known, or 0. Each license's rows are
    ordered by themselves, one per day; the totals are plain sums per day.
    """
    known = F.when(~F.isnan("mrr"), usd())
    rows = snapshots.select("licenseid", "dt", known.alias("known")).distinct()
    numbers = rows.select("dt").distinct().withColumn("number", F.row_number().over(Window.orderBy("dt")))
    history = Window.partitionBy("licenseid").orderBy("number")
    rows = rows.join(numbers, "dt").withColumn("usd", F.coalesce(F.last("known", ignorenulls=True).over(history), F.lit(0.0)))
    stayed = F.coalesce(F.lag("number").over(history) == F.col("number") - 1, F.lit(False))
    stays = F.coalesce(F.lead("number").over(history) == F.col("number") + 1, F.lit(False))
    rows = rows.select("dt", "usd", stayed.alias("stayed"), stays.alias("stays"), (F.col("usd") - F.lag("usd").over(history)).alias("rise"))

    def total(value: Column | str, when: Column | bool = True) -> Column:
        return F.sum(F.when(F.lit(when) if isinstance(when, bool) else when, value).otherwise(0.0))

    days = rows.groupBy("dt").agg(
        total(F.col("usd"), ~F.col("stayed")).alias("new"),
        total(F.col("rise"), F.col("stayed") & (F.col("rise") > 0)).alias("expanded"),
        total(-F.col("rise"), F.col("stayed") & (F.col("rise") < 0)).alias("reduced"),
        total(F.col("usd"), ~F.col("stays")).alias("leaving"),
        F.sum("usd").alias("closing"),
    )
    before = Window.orderBy("dt")  # one row per day
    return days.select(
        "dt",
        F.lag("closing", 1, 0.0).over(before).alias("opening"),
        "new",
        "expanded",
        "reduced",
        F.lag("leaving", 1, 0.0).over(before).alias("lost"),
        "closing",
    )


def _climb(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow parents to the top: (node, top, steps) of nodes below a top, and the links that go round in rings.

    ``links`` has node and parent (null: none). Every pass doubles the steps taken, so their
    number grows with the logarithm of the depth. When a pass brings no node to a top, those
    still climbing lead into rings; after as many steps as there are such nodes they have been
    round, and ``least`` is the smallest node above them.
    """
    top = F.col("parent").isNull()
    state = cut_lineage(
        links.select("node", F.coalesce("parent", "node").alias("top"), F.when(top, 0).otherwise(1).alias("steps"), F.col("parent").alias("least"), top.alias("done"))
    )
    taken, before = 1, None
    while (climbing := state.where("NOT done").count()) and (climbing != before or taken <= climbing):
        before = climbing
        above = state.select(F.col("node").alias("top"), F.struct("top", "steps", "least", "done").alias("next"))
        moved = state.where("NOT done").join(above, "top").select(
            "node",
            F.col("next.top").alias("top"),
            (F.col("steps") + F.col("next.steps")).alias("steps"),
            F.least("least", "next.least").alias("least"),
            F.col("next.done").alias("done"),
        )
        state = cut_lineage(state.where("done").unionByName(moved))
        taken *= 2
    rings = links.join(state.where("NOT done").select("node", "least"), "node")
    return state.where("done").select("node", "top", "steps"), rings


def license_bundles(licenses: DataFrame) -> DataFrame:
    """Per main license: the licenses in its bundle, their depth and revenue in US dollars.

    ``licenses`` is one day's snapshot. A license belongs to the main license reached from
    parent to parent. A parent that the day lacks is no parent, and where parents form a ring
    its smallest license is the main one. Unknown revenue is left out; null if none is known.
    """
    day = cut_lineage(licenses.select(F.col("licenseid").alias("node"), "parentid", usd().alias("usd")).distinct())
    parent = F.expr("try_cast(parentid AS bigint)")
    wanted = day.select("node", F.when(parent.cast("double") == F.col("parentid"), parent).alias("parent"))
    links = wanted.join(day.select(F.col("node").alias("parent"), F.lit(True).alias("exists")), "parent", "left")
    placed, rings = _climb(links.select("node", F.when(F.col("exists"), F.col("parent")).alias("parent")))
    if not rings.isEmpty():
        opened = rings.select("node", F.when(F.col("least") != F.col("node"), F.col("parent")).alias("parent"))
        placed = placed.unionByName(_climb(opened)[0])
    return placed.join(day, "node").groupBy(F.col("top").alias("licenseid")).agg(
        F.count(F.lit(1)).alias("licenses"), F.max("steps").alias("depth"), F.sum("usd").alias("mrr_usd")
    )
