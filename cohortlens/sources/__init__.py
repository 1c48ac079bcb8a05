"""Sources: Parquet tables, CSV files and raw CSV export lines."""

from cohortlens.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
