"""Readers for the landed log tables and raw text, and result sinks."""

from marketlens.sources.tables import TABLE_SCHEMAS, read_table, read_lines, read_kafka_lines

__all__ = ["TABLE_SCHEMAS", "read_table", "read_lines", "read_kafka_lines"]
