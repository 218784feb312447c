"""Readers for the warehouse tables and the caller-SQL source.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
Parquet files).  Reads use the declared schema of :mod:`staylens.sources.schemas`;
Catalyst then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staylens.sources.schemas import SCHEMAS

CLINICAL_TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose files were found to match their declared schemas: (application, path) and the files' names.
_MATCHING: dict[tuple[str, str], frozenset[str]] = {}


def check_stored_schema(spark: SparkSession, base_dir: str, name: str) -> None:
    """Fail, naming the column, when the stored files of a table differ from its declared schema.

    Files that have passed are listed but not opened again by the same application.  They are
    known by name: Spark writes no two files of the same name, so one replaced in place by
    other means is checked by the next application.
    """
    path = table_path(base_dir, name)
    place = spark.sparkContext.applicationId, path
    files = frozenset(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    if files and files == _MATCHING.get(place):
        return
    stored = spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name)).schema
    kinds = {f.name: f.dataType for f in stored.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in kinds:
            raise ValueError(f"table {name} lacks column {field.name}")
        if kinds[field.name] != field.dataType:
            raise ValueError(f"column {field.name} of table {name} is stored as {kinds[field.name].simpleString()}, "
                             f"not {field.dataType.simpleString()}")
    _MATCHING[place] = files


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared column types.

    A missing column and one stored with another type, wider or narrower, fail
    here instead of being coerced or read as NULL.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known tables: {', '.join(CLINICAL_TABLES)}")
    check_stored_schema(spark, base_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_present(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The rows of a table that have arrived so far; None while its folder is missing or empty."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as error:
        # Without files there is no schema yet.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Tables:
    """Lazy access to the warehouse tables of one folder: ``Tables(spark, d).icustays``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, base_dir: str, names=CLINICAL_TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def sql_source(spark: SparkSession, base_dir: str, sql: str) -> DataFrame:
    """Run caller-supplied Spark SQL over the registered warehouse tables.

    This replaces the built-in feature query with any query the caller writes;
    the result is lazy and is planned by Catalyst like any other DataFrame.
    """
    register_views(spark, base_dir)
    return spark.sql(sql)


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one warehouse table as a stream of arriving files (declared schema).

    A table stored as a folder streams every file that lands in it.  A table
    stored as a single file is watched through its parent folder, limited to
    that file name.  Files present at the start are checked like those of
    :func:`read_table`.
    """
    import os

    read_present(spark, base_dir, name)
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.startswith("file:") or "://" not in path
    if local and os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
