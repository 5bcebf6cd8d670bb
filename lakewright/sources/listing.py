"""File listings of a storage root as a DataFrame (path, bytes, modified).

Spark's ``binaryFile`` source lists files in parallel; selecting only path, length and
modification time keeps the file contents unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file under ``root``, recursively.

    Spark's file listing skips names starting with '_' or '.', so markers, checksums and
    staging folders are not in this listing; finding those needs a storage inventory or
    a catalog export in the same (path, bytes, modified) shape.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*")
        .load(root)
        .select(
            F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified"),
        )
    )
