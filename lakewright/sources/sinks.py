"""Writers of delimited exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import csv_line


def write_delimited(
    df: DataFrame,
    path: str,
    header: bool = False,
    split_by: str | None = None,
    single_file: bool = False,
) -> None:
    """Replace a comma-separated export at ``path``: RFC 4180 quoting, CRLF line ends.

    With ``split_by`` every value of that column gets its own folder
    (``<column>=<value>``), written in one job; adaptive execution rebalances the rows so
    a very large value is written by several tasks. ``single_file`` is for small reports.
    """
    if split_by:
        writer_df = df.hint("rebalance", split_by)
    elif single_file:
        writer_df = df.coalesce(1)
    else:
        writer_df = df
    w = (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("header", str(header).lower())
        .option("lineSep", "\r\n")
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
    )
    if split_by:
        w = w.partitionBy(split_by)
    w.csv(path)


def write_lines(df: DataFrame, path: str, line: str = "line", split_by: Sequence[str] = (), keep_others: bool = False) -> None:
    """Replace a text export whose lines are already formatted (CRLF line ends).

    With ``keep_others`` only the folders that get rows are replaced; otherwise nothing of
    the previous export stays.
    """
    keep = [*split_by, line]
    src = df.select(*keep)
    if split_by:
        src = src.hint("rebalance", *split_by)
    mode = "dynamic" if keep_others else "static"
    w = src.write.mode("overwrite").option("partitionOverwriteMode", mode).option("lineSep", "\r\n")
    if split_by:
        w = w.partitionBy(*split_by)
    w.text(path)


def csv_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(csv_line(*[F.col(c) for c in columns]).alias("line"))
