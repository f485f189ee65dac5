"""Reading the stored tables of the event store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a folder or ``name.parquet``)."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    return single


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
