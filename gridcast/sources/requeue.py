"""Second checks of quarantined telemetry, after the site register has been corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import parse_reading_time
from gridcast.session import join_register
from gridcast.sources import telemetry
from gridcast.sources.sinks import write_table


def recheck(quarantined: DataFrame, sites: DataFrame) -> DataFrame:
    """The quarantined rows with ``first_reason`` as stored and ``reason`` by the given register, null if now valid."""
    rows = quarantined.withColumnRenamed("reason", "first_reason").withColumn("ts", parse_reading_time(F.col("reading_time")))
    return telemetry.with_reason(rows, sites)


def replay_quarantine(spark: SparkSession, raw: DataFrame, sites: DataFrame, clean_path: str, quarantine_path: str, remaining_path: str) -> DataFrame:
    """Move the quarantined rows that are valid by ``sites`` to the clean table; return all rechecked rows.

    The quarantine keeps no signals, so moved rows are fetched from ``raw``, of which only the rows count that arrived
    while their site had rows to move. The rows that stay are written to ``remaining_path``, a new folder that takes
    the place of the old quarantine, which is left as it is.

    A replay may be repeated, also after one that failed half-way: rows that the clean table already has on
    the days concerned are not added again, and without any other ``raw`` is not read.
    """
    checked = recheck(spark.read.parquet(quarantine_path), sites)
    moved = checked.where("reason IS NULL").select("row_id", "site_id", "received_at", F.to_date("ts").alias("date")).persist()
    days = moved.agg(F.collect_set("date")).first()[0]  # one value a day
    known = spark.read.schema("row_id long, date date").parquet(clean_path).where(F.col("date").isin(days))
    missing = moved.where("row_id IS NOT NULL").join(known, ["date", "row_id"], "left_anti").persist()
    # Counting stores the few periods, so that the planner knows their size and need not exchange ``raw`` for them.
    periods = missing.groupBy("site_id").agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last")).persist()
    try:
        if periods.count():
            arrived = join_register(raw, periods, "site_id").where("received_at IS NULL OR received_at BETWEEN _first AND _last")
            added = telemetry.valid_rows(arrived.select(*raw.columns), sites)
            added = added.join(missing.select("date", "row_id"), ["date", "row_id"], "left_semi").select(*added.columns)
            telemetry.write_clean(added, clean_path, telemetry.shards_for(raw), mode="append")
    finally:
        for kept in (periods, missing, moved):
            kept.unpersist()
    write_table(checked.where("reason IS NOT NULL").select(*telemetry.QUARANTINE_COLUMNS), remaining_path, mode="error")
    return checked.select("row_id", "site_id", "first_reason", "reason")
