"""Streaming ingest of gateway telemetry and closed 15-minute buckets.

Rows arrive in receipt order. Validation is the batch rule (the register is
a static table joined to the stream), so a stream and a batch run over the
same rows give the same clean and quarantine tables.

No row is dropped for being late. Each micro-batch is compared with what is
stored already: re-sent copies repeat the whole row, so a copy of a clean row has
the same date, and a copy of a rejected row the same receipt time, and only the rows of
those dates are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast import config
from gridcast.operators import timeseries as tsops
from gridcast.session import exists
from gridcast.sources import telemetry


def read_arrivals(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw telemetry files landing under ``source`` (a path or glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _store_new(rows: DataFrame, path: str, number: int, within: str, day: Column, days: list, partition_by=()) -> None:
    """Write the rows of micro-batch ``number`` that no other batch stored, once per
    ``row_id``, to a folder of their own: a batch that is run again replaces its folder.

    ``day`` gives, from the column ``within``, a date that copies share; only ``days``, the dates that occur in the
    batch, are read back. Stored ids are sorted in with the rows, before them, so one exchange finds both kinds of copies.
    """
    spark, columns = rows.sparkSession, rows.columns
    rows = rows.withColumn("_stored", F.lit(False))
    if exists(spark, path):
        same_day = day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days))
        kind = rows.schema[within].dataType.simpleString()
        stored = spark.read.schema(f"row_id long, {within} {kind}, batch int").parquet(path).where(
            (F.col("batch") != number) & same_day & F.col("row_id").isNotNull())
        rows = rows.unionByName(stored.select("row_id", F.lit(True).alias("_stored")), allowMissingColumns=True)
    known = F.lag(F.lit(True), 1, False).over(Window.partitionBy("row_id").orderBy(F.desc("_stored")))
    new = rows.withColumn("_known", known).where("NOT _known AND NOT _stored").select(*columns)
    new.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={number}")


def start_ingest(raw: DataFrame, sites: DataFrame, clean_path: str, quarantine_path: str,
                 checkpoint: str) -> list[StreamingQuery]:
    """Add arriving rows to the clean table (partitioned by date) and the rejected ones,
    with their reason, to the quarantine table.

    A stopped and restarted ingest neither loses nor repeats a row: the checkpoint
    holds the source offsets, and a repeated micro-batch overwrites itself.
    """
    columns = telemetry.clean_columns(config.discover_charger_ids(raw.columns))

    def store(batch: DataFrame, number: int) -> None:
        rows = telemetry.classify(batch, sites)
        valid, received = F.col("reason").isNull(), F.to_date("received_at")
        found = rows.select(valid, F.when(valid, F.col("date")).otherwise(received)).distinct().collect()  # a few, however many rows arrive
        _store_new(rows.where(valid).select(*columns), clean_path, number, "date", F.col("date"), [d for v, d in found if v], ["date"])
        _store_new(rows.where(~valid).select(*telemetry.QUARANTINE_COLUMNS), quarantine_path, number, "received_at", received,
                   [d for v, d in found if not v])

    return [raw.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint}/ingest").start()]


BUCKET_COLUMNS = ("site_id", "ts", *config.INTERVAL_SIGNALS, "n_rows")


def bucket_stream(raw: DataFrame, sites: DataFrame, late_after: str = "10 minutes",
                  minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """Closed 15-minute buckets per site from arriving raw telemetry.

    The watermark trails the largest valid reading time by ``late_after``. A
    bucket is emitted once, when the watermark passes its end; rows for a
    bucket that already closed are dropped. Copies are removed per bucket,
    with the same lateness rule as the aggregation, and the bucket values
    follow the batch resample (per-row totals, then means and max).
    """
    rows = telemetry.classify(raw, sites)
    valid = rows.where(F.col("reason").isNull())
    valid = tsops.site_totals(valid.select(*telemetry.clean_columns(config.discover_charger_ids(raw.columns))))
    timed = valid.withWatermark("ts", late_after).withColumn("_bucket", F.window("ts", f"{minutes} minutes"))
    deduped = timed.dropDuplicates(["row_id", "_bucket"])
    means = [F.avg(c).alias(c) for c in (*config.SITE_SIGNALS, config.DEMAND_COLUMN)]
    agg = deduped.groupBy("site_id", "_bucket").agg(
        *means, F.max(config.CONNECTED_COLUMN).alias(config.CONNECTED_COLUMN),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select("site_id", F.col("_bucket.start").alias("ts"), *config.INTERVAL_SIGNALS, "n_rows")


def start_buckets(raw: DataFrame, sites: DataFrame, bucket_path: str, checkpoint: str,
                  late_after: str = "10 minutes") -> StreamingQuery:
    """Append closed buckets to a Parquet bucket table."""
    return (bucket_stream(raw, sites, late_after).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).outputMode("append").start(bucket_path))
