"""Joins share the rows of their largest keys, and of NULL keys, among many tasks."""

import os

import pytest
from pyspark.sql import functions as F

from staylens.operators.joins import split_join
from staylens.runtime import cut_lineage
from staylens.sources.ingest import one_per_row_id, route_by_stay
from staylens.sources.tables import read_table
from staylens.streaming.summaries import windowed_stream_rows

LONGEST_STAY = 199999991


@pytest.fixture()
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def tasks_of(rows, condition):
    return rows.where(condition).select(F.spark_partition_id()).distinct().count()


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_a_plain_join(spark, how):
    events = spark.createDataFrame([(None, i) for i in range(50)] + [(1, i) for i in range(200)] + [(2, 1), (9, 1)], "k int, e int")
    anchors = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "n")], "k int, a string")
    hot = spark.createDataFrame([(1,)], "k int")
    plain = events.join(anchors, "k", how).select("k", "e", "a")
    assert same_rows(split_join(events, anchors, "k", hot, how=how), plain)
    assert same_rows(split_join(events, anchors, "k", None, how=how), plain)


def test_ingest_splits_the_longest_stay_and_rows_without_one(spark, data_root, fixed_partitions):
    base = os.path.join(data_root, "sf0.01")
    chart, stays = one_per_row_id(read_table(spark, base, "chartevents")), read_table(spark, base, "icustays")
    routed = cut_lineage(route_by_stay(chart, stays, broadcast_max_rows=0))
    assert tasks_of(routed, F.col("icustay_id") == LONGEST_STAY) >= 6
    assert tasks_of(routed, F.col("icustay_id").isNull()) >= 6
    assert same_rows(routed, cut_lineage(route_by_stay(chart, stays)))


def test_stream_join_splits_the_longest_stay(spark, data_root, fixed_partitions):
    base = os.path.join(data_root, "sf0.01")
    chart = read_table(spark, base, "chartevents").select("icustay_id", "itemid", "charttime", "valuenum")
    stays = read_table(spark, base, "icustays")
    args = stays, "icustay_id", "intime", 240
    joined = windowed_stream_rows(chart, *args, broadcast_max_rows=0, backlog=lambda: chart)
    assert tasks_of(joined, F.col("icustay_id") == LONGEST_STAY) >= 6
    assert same_rows(joined, windowed_stream_rows(chart, *args))
