"""Table sources and sinks: declared schemas, readers, cache and ingest."""

from staylens.sources.tables import CLINICAL_TABLES, read_table, register_views, sql_source

__all__ = ["CLINICAL_TABLES", "read_table", "register_views", "sql_source"]
