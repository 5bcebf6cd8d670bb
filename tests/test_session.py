from pyspark.sql import functions as F

from lakewright.session import open_partitions


def test_partitioned_writes_keep_all_rows_and_the_setting(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(600).select("id", (F.col("id") % 9).alias("part"))
    with open_partitions(spark, most=4):  # fewer than there are partitions
        assert spark.conf.get(name) == "4"
        rows.write.partitionBy("part").parquet(f"{scratch}/parts")
    assert spark.conf.get(name) == before
    found = spark.read.parquet(f"{scratch}/parts").select("id", F.col("part").cast("long"))
    assert sorted(found.collect()) == sorted(rows.collect())
