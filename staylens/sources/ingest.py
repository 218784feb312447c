"""Ingest of raw measurement and diagnosis files into clean tables.

Raw deliveries may repeat a row (same ``row_id``, identical content).  Ingest
reads with the declared schema (a type mismatch fails the read), keeps one
copy per ``row_id`` and, for charted rows, sets rows without a known ICU stay
aside in a quarantine table written in the same pass as the clean one.  Each
run writes new output folders, so a rerun after a stop never appends
duplicates to an earlier run's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, hot_keys, shuffle_partitions, sized_broadcast, split_join
from staylens.sources.schemas import SCHEMAS


def one_per_row_id(df: DataFrame) -> DataFrame:
    """One row per ``row_id`` (copies share the id and are identical)."""
    return df.dropDuplicates(["row_id"])


def route_by_stay(chart: DataFrame, icustays: DataFrame, *, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``table``: ``'clean'`` for rows whose icustay_id names a stay,
    ``'quarantine'`` for rows with a NULL or unknown icustay_id.

    One left join against the distinct stay ids tags every row, so both
    outputs come from a single pass (and a single deduplication shuffle)
    over the charted rows; no row is dropped or repeated.  With too many stays to
    broadcast, the rows of one long stay, and those without a stay, are still
    shared out among many tasks.
    """
    stays = icustays.select("icustay_id").where(F.col("icustay_id").isNotNull()).distinct()
    stays = stays.withColumn("_known", F.lit(True))
    small = sized_broadcast(stays, broadcast_max_rows)
    if small is not None:
        tagged = chart.join(small, "icustay_id", "left")
    else:
        tagged = split_join(chart, stays, "icustay_id", hot_keys(chart, "icustay_id", shuffle_partitions(chart)), how="left")
    table = F.when(F.col("_known"), F.lit("clean")).otherwise(F.lit("quarantine"))
    return tagged.select(*chart.columns, table.alias("table"))


def read_routed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table (``'clean'`` or ``'quarantine'``) of a routed chart ingest.

    Each table is its own folder ``table=<name>`` below ``folder``; reading
    through the parent with the declared schema also covers a table that
    received no rows.
    """
    schema = T.StructType([*SCHEMAS["chartevents"].fields, T.StructField("table", T.StringType())])
    return spark.read.schema(schema).parquet(folder).where(F.col("table") == table).drop("table")


def flag_diagnoses(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``in_dictionary`` (exact-text code match) and ``repeat_in_admission``.

    A row repeats when an earlier row of its admission, ordered by ``seq_num``
    (NULL last) then ``row_id``, has the same code.  The first row of each
    (admission, code) is found with a grouped minimum, not a window, so a
    large admission is combined map-side rather than sorted in one task.
    """
    codes = dictionary.select("icd9_code").where(F.col("icd9_code").isNotNull()).distinct()
    codes = codes.withColumn("in_dictionary", F.lit(True))
    small = sized_broadcast(codes, DEFAULT_BROADCAST_MAX_ROWS)
    codes = small if small is not None else codes
    order_key = F.struct(F.col("seq_num").isNull().alias("k0"), F.col("seq_num").alias("k1"), F.col("row_id").alias("k2"))
    firsts = (
        diagnoses.where(F.col("icd9_code").isNotNull())
        .groupBy("hadm_id", "icd9_code")
        .agg(F.min(order_key).alias("_first"))
    )
    cols = diagnoses.columns
    flagged = (
        diagnoses.withColumn("_key", order_key)
        .join(codes, "icd9_code", "left")
        .join(firsts, ["hadm_id", "icd9_code"], "left")
    )
    return flagged.select(
        *cols,
        F.coalesce(F.col("in_dictionary"), F.lit(False)).alias("in_dictionary"),
        F.coalesce(F.col("_key") != F.col("_first"), F.lit(False)).alias("repeat_in_admission"),
    )
