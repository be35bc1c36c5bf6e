"""Input tables: explicit schemas and checked parquet reads."""

from wardlens.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
