"""Scans of the raw input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import schemas
from tagloom.sources.store import is_folder


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw Parquet table of ``base_dir`` with its fixed schema.

    Column pruning and filters written against the result reach the Parquet
    scan, so callers select only what they use.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw Parquet table of ``base_dir`` as a file stream with its fixed schema.

    A table stored as a folder streams its part files, and new files that land there become new micro-batches. A
    table stored as a single file is picked out of ``base_dir`` by its exact name, and so are numbered deliveries beside it (``name_001.parquet``).
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}{{,_[0-9]*}}.parquet").parquet(base_dir)
