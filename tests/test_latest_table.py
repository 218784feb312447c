"""The version log returns the latest rows and looks keys up in their own buckets."""

from pyspark.sql import functions as F

from staylens.runtime import fresh_work_path
from staylens.streaming.latest import LatestTable


def test_lookups_read_only_the_buckets_of_their_keys(spark):
    table = LatestTable(spark, fresh_work_path(spark, "latest"), ["k", "part"], bucket_by=["k"], buckets=5)
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit("a").alias("part"), F.col("id").alias("v"))
    table.write_batch(rows, 1)
    table.write_batch(rows.where("k < 100").withColumn("v", F.lit(-1).cast("long")), 2)
    table.write_batch(rows.where("k < 100").withColumn("v", F.lit(-1).cast("long")), 2)  # a batch replayed
    keys = spark.createDataFrame([(7,), (300,), (999,)], "k int")
    assert {tuple(r) for r in table.current_for(keys, on=["k"]).collect()} == {(7, "a", -1), (300, "a", 300)}
    plan = table.log_for(keys, on=["k"])._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert spark.read.parquet(table.path).select("_bucket").distinct().count() == 5
    # Keys that don't tell the bucket are looked up in the whole log.
    assert table.current_for(spark.createDataFrame([("a",)], "part string"), on=["part"]).count() == 500
    snapshot = table.compact(fresh_work_path(spark, "latest"))
    assert spark.read.parquet(snapshot.path).count() == 500 and snapshot.current().exceptAll(table.current()).isEmpty()
    for log in (table, snapshot):
        log.write_batch(rows.where("k = 3").withColumn("v", F.lit(9).cast("long")), 3)
    assert snapshot.current().exceptAll(table.current()).isEmpty()
    assert snapshot.current_for(keys.limit(0), on=["k"]).count() == 0
