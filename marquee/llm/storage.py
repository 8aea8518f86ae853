"""Reading tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name``: a Parquet file or a folder of part files under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in shared storage and read back.

    Later uses read the same rows, also when executors are lost, and nothing
    before the table is computed again.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
