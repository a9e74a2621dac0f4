"""Reading the Parquet tables a job works on.

A *tables directory* holds one ``<name>.parquet`` per table. Every job takes
that directory as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``tables_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """Path pattern for reading the table ``name`` as a file stream.

    The file stream source takes a folder or a glob pattern, not a single
    file; a one-alternative brace pattern names exactly that file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
