"""From clean telemetry rows to a regular 15-minute series per site.

Order matters: charger values are summed per raw row first (a null counts as
0, so a row without charger readings contributes a demand of 0), rows are then
averaged per bucket, and only then are missing buckets filled. Lags, rolling
means and targets are taken on the filled grid.

Scale: the bucket aggregation is partial on the map side, so a hot site's
raw rows never meet in one task; per-site windows run only after bucketing,
where a site holds at most one row per 15 minutes of its time span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import bucket_start

KEYS = ("site_id",)


def _ids(df: DataFrame, charger_ids):
    return list(charger_ids) if charger_ids is not None else config.discover_charger_ids(df.columns)


def _sum0(cols) -> Column:
    expr = F.lit(0.0)
    for c in cols:
        expr = expr + F.coalesce(F.col(c), F.lit(0.0))
    return expr


def site_totals(clean: DataFrame, charger_ids=None) -> DataFrame:
    """Add per-row ``total_ev_power_demand`` and ``total_evs_connected``.

    The sums run over every charger of the layout with nulls counted as 0.
    """
    ids = _ids(clean, charger_ids)
    return clean.withColumns({
        config.DEMAND_COLUMN: _sum0([f"charger_{i}_power" for i in ids]),
        config.CONNECTED_COLUMN: _sum0([f"charger_{i}_connected" for i in ids]),
    })


def resample(clean: DataFrame, keys=KEYS, charger_ids=None,
             minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """Per site and left-closed UTC bucket: null-skipping means of weather, PV
    and demand, max of connected vehicles, and the row count. No gap filling."""
    rows = site_totals(clean, charger_ids)
    rows = rows.withColumn("_bucket", bucket_start(F.col("ts"), minutes))
    means = [F.avg(c).alias(c) for c in config.SITE_SIGNALS + (config.DEMAND_COLUMN,)]
    return (rows.groupBy(*keys, "_bucket")
            .agg(*means, F.max(config.CONNECTED_COLUMN).alias(config.CONNECTED_COLUMN),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumnRenamed("_bucket", "ts"))


def gap_fill(buckets: DataFrame, keys=KEYS, signals=config.INTERVAL_SIGNALS,
             minutes: int = config.INTERVAL_MINUTES, keep=()) -> DataFrame:
    """Every bucket from each site's first to last, with values carried forward.

    Each present bucket first takes, per column, the last non-null value up to
    it; it then emits itself and the missing buckets up to the next present
    one, all carrying those values. This needs one per-site window and no
    join, and a gap can only be as long as the site's own time span.
    ``filled`` marks the generated buckets. The columns ``keep`` stay with the present
    buckets and are null in the generated ones.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    carried = buckets.select(
        *keys, "ts",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in signals],
        F.lead("ts").over(w).alias("_next"), *keep,
    )
    last = F.coalesce(F.col("_next") - step, F.col("ts"))
    out = carried.select(
        *keys, F.explode(F.sequence(F.col("ts"), last, step)).alias("_ts"), "ts", *signals, *keep,
    )
    return out.select(*keys, F.col("_ts").alias("ts"), *signals, *[F.when(F.col("_ts") == F.col("ts"), F.col(c)).alias(c) for c in keep],
                      (F.col("_ts") != F.col("ts")).alias("filled"))


def interval_table(clean: DataFrame, keys=KEYS, charger_ids=None) -> DataFrame:
    """Gap-free 15-minute series of the seven interval signals per site."""
    filled = gap_fill(resample(clean, keys, charger_ids), keys)
    return filled.select(*keys, "ts", *config.INTERVAL_SIGNALS)


def cyclical_time(df: DataFrame) -> DataFrame:
    """sin/cos of the whole UTC hour over 24 and the weekday (Monday 0) over 7."""
    h = F.hour("ts").cast("double")
    d = F.weekday("ts").cast("double")
    return df.withColumns({
        "hour_sin": F.sin(F.lit(2 * math.pi) * h / 24),
        "hour_cos": F.cos(F.lit(2 * math.pi) * h / 24),
        "day_of_week_sin": F.sin(F.lit(2 * math.pi) * d / 7),
        "day_of_week_cos": F.cos(F.lit(2 * math.pi) * d / 7),
    })


def lag_columns(keys=KEYS) -> dict[str, Column]:
    w = Window.partitionBy(*keys).orderBy("ts")
    sources = {"pv": config.PV_COLUMN, "ev_demand": config.DEMAND_COLUMN,
               "connected": config.CONNECTED_COLUMN}
    return {f"{name}_lag_{k}": F.lag(src, k).over(w)
            for name, src in sources.items() for k in config.LAGS}


def rolling_columns(keys=KEYS) -> dict[str, Column]:
    w = Window.partitionBy(*keys).orderBy("ts")
    frame = w.rowsBetween(1 - config.ROLLING_ROWS, Window.currentRow)

    def full_mean(c):
        return F.when(F.count(c).over(frame) == config.ROLLING_ROWS, F.avg(c).over(frame))

    return {"pv_roll_mean_1h": full_mean(config.PV_COLUMN),
            "ev_roll_mean_1h": full_mean(config.DEMAND_COLUMN)}


def target_columns(keys=KEYS) -> dict[str, Column]:
    w = Window.partitionBy(*keys).orderBy("ts")
    return {config.TARGET_PV: F.lead(config.PV_COLUMN).over(w),
            config.TARGET_EV: F.lead(config.DEMAND_COLUMN).over(w)}


def lag_features(intervals: DataFrame, keys=KEYS) -> DataFrame:
    return intervals.withColumns(lag_columns(keys))


def rolling_mean(intervals: DataFrame, keys=KEYS) -> DataFrame:
    return intervals.withColumns(rolling_columns(keys))


def next_interval_targets(intervals: DataFrame, keys=KEYS) -> DataFrame:
    return intervals.withColumns(target_columns(keys))
