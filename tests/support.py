"""Helpers shared by the tests: a local session and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "patients", "admissions", "icustays", "diagnoses_icd", "d_icd_diagnoses", "labevents", "chartevents",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_session() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[8]")
        .appName("staylens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-test-ckpt-"))
    return spark


_STORED: dict[str, str] = {}


def stored_features(spark: SparkSession, base_dir: str) -> str:
    """The stay feature table of ``base_dir`` as Parquet, written once; hand-worked cases test its content."""
    from staylens.jobs.features import stay_features

    if base_dir not in _STORED:
        path = os.path.join(tempfile.mkdtemp(prefix="staylens-features-"), "stay_features")
        stay_features(spark, base_dir).write.parquet(path)
        _STORED[base_dir] = path
    return _STORED[base_dir]


def duck_rows(sql: str, base_dir: str, stored: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    if stored:
        con.execute(f"CREATE VIEW stay_features AS SELECT * FROM read_parquet('{stored}/*.parquet')")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return _norm(a) == _norm(b)


def compare(df: DataFrame, sql: str, base_dir: str, tol: float = 1e-6) -> list[str]:
    """Differences between a DataFrame and DuckDB SQL (as multisets of rows)."""
    problems = []
    stored = stored_features(df.sparkSession, base_dir) if "stay_features" in sql else None
    dcols, drows = duck_rows(sql, base_dir, stored)
    if list(df.columns) != dcols:
        problems.append(f"columns differ: {df.columns} vs {dcols}")
        return problems
    srows = [tuple(r) for r in df.collect()]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}")
    a = sorted((tuple(_norm(x) for x in r) for r in srows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in drows), key=_sort_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(close(p, q, tol) for p, q in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
