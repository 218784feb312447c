"""Runnable jobs: each is ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding one Parquet table per warehouse table
(``<base_dir>/<name>.parquet``).  Jobs that need to write (caches, ingested
tables, models, streaming checkpoints) write below the session's shared work
folder (see :mod:`staylens.runtime`).  Reference SQL that states what a job
returns sits beside the job code as ``<name>.sql`` (DuckDB dialect, over the
tables registered as views under their own names).  A reference file may
use a shared sub-query from ``sql/parts`` by writing ``{{part_name}}``.
``{{stay_features}}`` stands for the stored stay feature table, which must be
registered beside the raw tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


STORED_FEATURES = "stay_features"


def _inline_parts(text: str, depth: int = 0) -> str:
    for part in sorted((SQL_DIR / "parts").glob("*.sql")):
        token = "{{" + part.stem + "}}"
        if token in text:
            body = _inline_parts(part.read_text(), depth + 1) if depth < 5 else part.read_text()
            text = text.replace(token, "(\n" + body.rstrip().rstrip(";") + "\n)")
    return text


def reference_sql(name: str) -> str:
    """The reference SQL text stating what job ``name`` returns."""
    text = _inline_parts((SQL_DIR / f"{name}.sql").read_text())
    return text.replace("{{" + STORED_FEATURES + "}}", STORED_FEATURES)


def reads_stored_features(name: str) -> bool:
    """Whether the reference SQL of ``name`` needs the stored stay feature table."""
    return re.search(rf"\b{STORED_FEATURES}\b", reference_sql(name)) is not None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
