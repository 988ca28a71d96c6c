"""Sources: tables, file streams, Kafka, JSON-lines files and SSE captures."""

from changeflow.sources.tables import read_table, table_path, table_stream

__all__ = ["read_table", "table_path", "table_stream"]
