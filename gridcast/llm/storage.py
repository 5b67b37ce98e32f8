"""Intermediate tables in the shared folder, and small table helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import configure, new_run_dir


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs: Arrow batches bounded in rows and bytes,
    so a few very long texts never meet thousands of others in one batch, and run-time
    Bloom filters, so a join with a few selected documents moves only their texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    return spark


def written(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write ``df`` under the run's folder and read it back: cuts the lineage and
    keeps the rows if an executor is lost."""
    path = f"{run}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def bucket_count(docs: DataFrame, size: Column, per_bucket: float) -> int:
    """Buckets so that each holds about ``per_bucket`` of the summed ``size``,
    and at least four for each shuffle partition to even them out."""
    total = docs.agg(F.sum(size)).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * partitions, int(total / per_bucket) + 1)
