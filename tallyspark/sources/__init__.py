"""Reading and writing tables: declared-schema Parquet reads, staged publishes,
appends with row counts, and JDBC."""

from tallyspark.sources.tables import (
    append_rows,
    ensure_table,
    publish,
    read_or_empty,
    read_table,
    recover_publishes,
    replace_rows,
    source_path,
    table_exists,
)

__all__ = [
    "append_rows", "ensure_table", "publish", "read_or_empty",
    "read_table", "recover_publishes", "replace_rows", "source_path", "table_exists",
]
