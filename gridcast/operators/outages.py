"""Telemetry outages and the throttle decisions that were made during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import bucket_start

KEYS = ("site_id",)


def telemetry_outages(clean: DataFrame, decisions: DataFrame, keys=KEYS, minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """One row per run of 15-minute intervals without a clean row, between a site's first and last.

    ``silence_s`` is the time between the readings on both sides; ``n_throttle`` counts the throttled
    rows of ``decisions`` (site, ts, status) within the outage, which rested on values carried forward.

    A site's rows are first reduced to one per interval, so only those are ordered in one task. The
    intervals of an outage meet the decisions by site and time, without a range join.
    """
    filled = clean.groupBy(*keys, bucket_start(F.col("ts"), minutes).alias("_bucket")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    site = Window.partitionBy(*keys).orderBy("_bucket")
    gaps = filled.select(*keys, (F.lag("_bucket").over(site) + step).alias("outage_start"), F.col("_bucket").alias("outage_end"),
                         F.lag("_last").over(site).alias("_before"), F.col("_first").alias("_after")).where("outage_start < outage_end")
    between = (F.unix_micros("_after") - F.unix_micros("_before")) / 1e6
    length = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / (minutes * 60_000_000)
    gaps = gaps.select(*keys, "outage_start", "outage_end", length.cast("long").alias("n_intervals"), between.alias("silence_s"))
    silent = gaps.select("*", F.explode(F.sequence("outage_start", F.col("outage_end") - step, step)).alias("ts"))
    throttled = decisions.where("status = 'throttle'").select(*keys, "ts", F.lit(1).alias("_throttled"))
    return silent.join(throttled, [*keys, "ts"], "left").groupBy(
        *keys, "outage_start", "outage_end", "n_intervals", "silence_s").agg(F.count("_throttled").alias("n_throttle"))
