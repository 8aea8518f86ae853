"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TABLES
from marquee.session import check_settings


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table under ``data_dir`` with its declared schema."""
    check_settings(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table: a single file, or a folder whose part
    files are picked up as they land."""
    check_settings(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern: Spark takes a plain path for a folder.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")
