"""Merge of clean telemetry into a latest-version table keyed by site and time.

Rows with equal ``site_id`` and ``ts`` are versions of one reading; the kept
version has the latest ``received_at``, then the larger ``row_id``. "Keep the
maximum" is associative and commutative, so merging batches in any order,
or a batch twice, gives the same table as one load.

The target is stored partitioned by ``date``. A merge first compares the batch
with the stored keys and versions of its dates. Only dates that get a new or later
version are resolved and rewritten (dynamic partition overwrite), so a batch
that is merged again rewrites nothing. The resolved
partitions are staged first, because Spark cannot overwrite a path it is
reading from in the same job. A new table is written at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = ("site_id", "ts")
SHARDS = 8  # parts of a date, so that a date with many rows is resolved and written by several tasks


def latest_versions(rows: DataFrame, key=KEY, shards: int = SHARDS) -> DataFrame:
    """One row per key: the latest received version, ties to the larger row id.

    Rows are dealt out by date and a hash of the key, so picking versions and
    writing by date share one exchange, and a date gets at most ``shards`` files.
    """
    dealt = rows.withColumn("_shard", F.pmod(F.xxhash64(*key), F.lit(shards))).repartition("date", "_shard")
    w = Window.partitionBy("date", "_shard", *key).orderBy(F.col("received_at").desc(), F.col("row_id").desc())
    return dealt.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "_shard")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def news(batch: DataFrame, target: DataFrame, key=KEY) -> DataFrame:
    """The rows of ``batch`` that are new to the table or later than its version."""
    at = ["date", *key]
    stored = target.select(*at, F.struct("received_at", "row_id").alias("_stored"))
    stored = stored.join(batch.select(*at), at, "left_semi").withColumnsRenamed({c: f"_{c}" for c in at})
    same = [F.col(c) == F.col(f"_{c}") for c in at]
    return batch.join(stored, [*same, F.col("_stored") >= F.struct("received_at", "row_id")], "left_anti")


def merge_into(spark: SparkSession, batch: DataFrame, target_path: str, staging_path: str,
               key=KEY, shards: int = SHARDS) -> None:
    """Merge ``batch`` (clean telemetry rows with a ``date`` column) into the
    date-partitioned table at ``target_path``.

    ``staging_path`` must be a fresh folder for this merge.
    """
    cols = batch.columns
    if not _exists(spark, target_path):
        latest_versions(batch.select(*cols), key, shards).write.partitionBy("date").parquet(target_path)
        return
    target = spark.read.parquet(target_path)
    changes = news(batch.select(*cols), target, key).persist()
    try:
        if changes.isEmpty():
            return
        touched = target.join(changes.select("date").distinct(), "date", "left_semi")
        merged = latest_versions(touched.select(*cols).unionByName(changes), key, shards)
        merged.write.mode("overwrite").partitionBy("date").parquet(staging_path)
    finally:
        changes.unpersist()
    staged = spark.read.parquet(staging_path).select(*cols)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.write.mode("overwrite").partitionBy("date").parquet(target_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def staging_folder(target_path: str, n: int) -> str:
    base = target_path.rstrip("/")
    if "://" in base:
        return f"{base}_staging/{n}"
    return os.path.join(base + "_staging", str(n))
