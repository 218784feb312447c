"""A merge-on-read table that holds the latest version of each key.

Streaming aggregations in update mode emit, per micro-batch, the new values
of the keys that changed.  ``LatestTable.write_batch`` appends those rows
tagged with the batch id; ``LatestTable.current`` keeps, per key, the row of
the highest batch id.  A micro-batch replayed after a restart appends rows
identical to the ones it wrote before, so replays never change the result,
and nothing is ever deleted or rewritten in place.  ``compact`` writes a
one-row-per-key snapshot to a new folder when the version log grows long.

The log is stored in buckets by key, so looking up the keys of a micro-batch
reads their buckets only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
BUCKET = "_bucket"


class LatestTable:
    """``bucket_by`` names the keys that lookups know; by default all of them.

    Choose many more ``buckets`` than a micro-batch has keys for large tables.  Their number and
    ``bucket_by`` must stay the same for the life of a table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], bucket_by: Sequence[str] | None = None,
                 buckets: int = 16):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self.buckets = buckets

    def _bucket(self) -> Column:
        # As text, so that keys of other integer types find the same bucket.
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.bucket_by]), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, version: int, mode: str, path: str) -> None:
        rows = df.withColumns({VERSION: F.lit(int(version)).cast("long"), BUCKET: self._bucket()})
        rows.repartition(BUCKET).write.mode(mode).partitionBy(BUCKET).parquet(path)

    def write_batch(self, df: DataFrame, version: int) -> None:
        self._write(df, version, "append", self.path)

    def _latest(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in (*self.keys, VERSION, BUCKET)]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path)
            return True
        except AnalysisException:
            return False

    def last_version(self) -> int:
        return self.spark.read.parquet(self.path).agg(F.max(VERSION)).first()[0] or 0

    def current(self, schema_hint: DataFrame | None = None) -> DataFrame:
        """One row per key: the values of its highest version."""
        try:
            log = self.spark.read.parquet(self.path)
        except AnalysisException:
            if schema_hint is None:
                raise
            return schema_hint.limit(0)
        return self._latest(log)

    def log_for(self, keys: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """All stored versions whose ``on`` columns (default: all key columns) appear in ``keys``.

        Only the buckets of these keys are read, if ``on`` holds the columns that the
        table is bucketed by.
        """
        on = list(on or self.keys)
        log = self.spark.read.parquet(self.path)
        if set(self.bucket_by) <= set(on):
            touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            log = log.where(F.col(BUCKET).isin(touched))
        return log.join(keys, on, "left_semi")

    def current_for(self, keys: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Latest rows whose ``on`` columns appear in ``keys``; see :meth:`log_for`."""
        return self._latest(self.log_for(keys, on))

    def compact(self, snapshot_path: str) -> "LatestTable":
        """Write the current rows (version 0) to a new folder and use it from now on."""
        self._write(self.current(), 0, "errorifexists", snapshot_path)
        return LatestTable(self.spark, snapshot_path, self.keys, self.bucket_by, self.buckets)
