"""Writing result tables and reading them back.

A written table is read back with the schema and column order it was written
with, so partition columns keep their type and place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_back(spark, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(like.schema)
    df = reader.load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return read_back(df.sparkSession, path, df, fmt)
