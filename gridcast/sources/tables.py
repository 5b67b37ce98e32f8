"""Reading the input tables from a data folder.

Every input is one Parquet dataset per table inside a folder; jobs take that
folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry as scanned."""
    return read_table(spark, data_dir, "telemetry_raw")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def read_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chargers")
