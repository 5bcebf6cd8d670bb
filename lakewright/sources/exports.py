"""Bulk exports delivered as numbered text chunks, rebuilt into CSV records.

Chunks are cut every N characters, anywhere, including inside records. Instead of
concatenating a whole export into one value (which would put an export on one task and
in one row), each chunk is split at its newlines into pieces; the number of newlines in
all earlier chunks of the export gives every piece its line number, and a line is the
concatenation of its pieces in chunk order. A line spans only a few chunks, so every
group stays small, and the result does not depend on where the cuts fell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.ordering import running_sums_before
from lakewright.session import cut_lineage

# Fields of an export record, in file order.
EXPORT_FIELDS = ["version", "account_code", "line_item", "month", "amount", "comment"]


def complete_exports(chunks: DataFrame) -> DataFrame:
    """Export ids whose chunk numbers run from 0 without a gap."""
    return (
        chunks.groupBy("export_id")
        .agg(F.count_distinct("chunk").alias("n"), F.min("chunk").alias("lo"), F.max("chunk").alias("hi"))
        .where((F.col("lo") == 0) & (F.col("hi") == F.col("n") - 1))
        .select("export_id")
    )


def export_lines(chunks: DataFrame) -> DataFrame:
    """(export_id, line_index, text) for every line of every complete export (header is 0)."""
    once = chunks.dropDuplicates(["export_id", "chunk"])
    once = once.join(complete_exports(once), "export_id", "left_semi")
    pieces = once.select("export_id", "chunk", F.split(F.col("body"), "\n", -1).alias("pieces"))
    pieces = pieces.withColumn("newlines", F.size("pieces") - 1)
    offsets = running_sums_before(pieces, ["export_id"], [F.col("chunk")], "newlines", name="before")
    exploded = offsets.select(
        "export_id", "chunk", "before", F.posexplode("pieces").alias("j", "piece")
    ).select("export_id", "chunk", (F.col("before") + F.col("j")).alias("line_index"), "piece")
    lines = exploded.groupBy("export_id", "line_index").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("chunk", "piece"))), lambda x: x["piece"]), ""
        ).alias("text")
    )
    return lines


def assemble_export_chunks(chunks: DataFrame) -> DataFrame:
    """Records of complete exports: the header line and an empty last line are dropped;
    each other line splits at ',' into the six fields (the comment keeps any further
    commas; fields that a short line lacks are null); ``amount`` is a double or null."""
    lines = export_lines(chunks)
    last = lines.groupBy("export_id").agg(F.max("line_index").alias("_last"))
    data = lines.join(last, "export_id").where(
        (F.col("line_index") >= 1) & ~((F.col("line_index") == F.col("_last")) & (F.col("text") == ""))
    )
    parts = F.split(F.col("text"), ",", len(EXPORT_FIELDS))
    cols = [F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(EXPORT_FIELDS)]
    out = data.select("export_id", F.col("line_index").cast("bigint").alias("line_no"), *cols)
    return out.withColumn("amount", F.trim(F.col("amount")).try_cast("double"))


def export_amount_totals(records: DataFrame) -> DataFrame:
    """Per (export_id, version, month): record count and summed amount (null if none)."""
    return records.groupBy("export_id", "version", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )


def check_exports(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What can be loaded and what can't: (lines, rejected exports).

    An export is rejected, with a reason, if a chunk between 0 and its highest is missing
    or its first line isn't the expected header. The data lines of all others come as
    export_id, line_no (from 1), text and valid: whether the line has exactly six fields.
    An empty last line is no line.
    """
    exports = chunks.select("export_id").distinct()
    lines = cut_lineage(export_lines(chunks))
    ends = lines.groupBy("export_id").agg(
        F.max("line_index").alias("last"), F.bool_or((F.col("line_index") == 0) & (F.col("text") == ",".join(EXPORT_FIELDS))).alias("headed")
    )
    reason = F.when(F.col("headed").isNull(), "missing chunk").when(~F.col("headed"), "unexpected header")
    rejected = exports.join(ends, "export_id", "left").select("export_id", reason.alias("reason")).where("reason IS NOT NULL")
    data = lines.join(ends.where("headed"), "export_id").where("line_index > 0 AND NOT (line_index = last AND text = '')")
    valid = F.size(F.split("text", ",", -1)) == len(EXPORT_FIELDS)
    return data.select("export_id", F.col("line_index").cast("bigint").alias("line_no"), "text", valid.alias("valid")), rejected


def export_records(lines: DataFrame) -> DataFrame:
    """Data lines split into the six fields; an amount that isn't a number is null."""
    parts = F.split("text", ",", -1)
    out = lines.select("export_id", "line_no", *[F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(EXPORT_FIELDS)])
    return out.withColumn("amount", F.nanvl(F.trim("amount").try_cast("double"), F.lit(None).cast("double")))
