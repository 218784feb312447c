"""Parquet sink, source and a path-keyed cache of a built table.

Cache layout below the cache path::

    data-<run>/        the rows of one build (Parquet)
    complete/<run>/    a one-row marker written only after data-<run> committed

A build counts as present only through its marker, so a build stopped midway
is ignored and rebuilt whole into a new ``data-<run>`` folder; nothing is ever
appended to an earlier build and nothing at the caller's path is deleted.
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new ``path`` (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)


def parquet_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder, optionally with a declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def complete_build(spark: SparkSession, cache_path: str) -> str | None:
    """The data folder of the newest complete build at ``cache_path``, if any."""
    try:
        markers = spark.read.option("recursiveFileLookup", "true").parquet(f"{cache_path}/complete")
        row = markers.agg(F.max("run")).first()
    except AnalysisException:
        return None
    if row is None or row[0] is None:
        return None
    return f"{cache_path}/data-{row[0]}"


def write_complete(spark: SparkSession, df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new build below ``root`` and mark it complete; returns its folder.

    With ``partition_by`` the rows are written in one pass into one folder
    per value of that column.  A run stopped midway leaves a build without a
    marker, which readers of :func:`complete_build` never see, so rerunning
    never duplicates rows.
    """
    run = f"{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"
    data = f"{root}/data-{run}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(data)
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("errorifexists").parquet(
        f"{root}/complete/{run}"
    )
    return data


def materialize(
    spark: SparkSession, build: Callable[[], DataFrame], cache_path: str | None
) -> DataFrame:
    """Return the cached table at ``cache_path`` or build, store and return it.

    * no path: ``build()`` is returned and nothing is written;
    * a complete cached build exists: it is read back and ``build`` is never
      called (the cache is keyed on the path alone);
    * otherwise the table is built, written and read back; if writing fails
      a warning is issued and the built rows are returned uncached.
    """
    if cache_path is None:
        return build()
    found = complete_build(spark, cache_path)
    if found is not None:
        return spark.read.parquet(found)
    df = build()
    try:
        data = write_complete(spark, df, cache_path)
    except Exception as exc:  # the rows are still returned when the cache cannot be written
        warnings.warn(f"could not write the cache at {cache_path}: {exc}", RuntimeWarning, stacklevel=2)
        return df
    return spark.read.parquet(data)
