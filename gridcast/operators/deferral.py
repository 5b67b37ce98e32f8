"""How much charging would have to wait if grid import were held to a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators.control import with_limits

KEYS = ("site_id",)

NEGLIGIBLE_WH = 0.001  # less than this counts as nothing waiting


def waiting_energy(intervals: DataFrame, limits=config.SWEEP_GRID_LIMITS_W, keys=KEYS, minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """The energy asked for in each interval and the energy that waits after it, in Wh, at every limit.

    An interval has room for the site's solar output plus the limit; what doesn't fit waits for later
    room. The queue after an interval is the running balance of demand and room less the lowest balance
    so far, so it needs two window sums and no loop over time. Each limit of a site is a group of its own.
    """
    hours = minutes / 60
    asked = F.greatest(F.lit(0.0), F.coalesce(F.col(config.DEMAND_COLUMN), F.lit(0.0))) * hours
    room = F.greatest(F.lit(0.0), F.coalesce(F.col(config.PV_COLUMN), F.lit(0.0)) + F.col("grid_limit_w")) * hours
    upto = Window.partitionBy(*keys, "grid_limit_w").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = with_limits(intervals.select(*keys, "ts", config.DEMAND_COLUMN, config.PV_COLUMN), limits)
    rows = rows.select(*keys, "grid_limit_w", "ts", asked.alias("asked_wh"), F.sum(asked - room).over(upto).alias("balance"))
    waiting = F.col("balance") - F.least(F.lit(0.0), F.min("balance").over(upto))
    rows = rows.withColumn("waiting_wh", waiting).drop("balance")
    return rows.withColumn("waiting_wh", F.when(F.col("waiting_wh") > NEGLIGIBLE_WH, F.col("waiting_wh")).otherwise(0.0))


def deferred_charging(intervals: DataFrame, limits=config.SWEEP_GRID_LIMITS_W, keys=KEYS) -> DataFrame:
    """Per site and limit: intervals after which energy waits, the longest run of them, the most energy
    waiting and what is left at the end."""
    rows = waiting_energy(intervals, limits, keys)
    w = Window.partitionBy(*keys, "grid_limit_w").orderBy("ts")
    rows = rows.withColumn("position", F.row_number().over(w))
    served = F.max(F.when(F.col("waiting_wh") == 0, F.col("position"))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("wait", F.col("position") - F.coalesce(served, F.lit(0)))
    return rows.groupBy(*keys, "grid_limit_w").agg(
        F.count(F.lit(1)).alias("n_intervals"), (F.sum("asked_wh") / 1000).alias("demand_kwh"),
        F.count_if(F.col("waiting_wh") > 0).alias("n_waiting"), F.max("wait").cast("bigint").alias("longest_wait"),
        (F.max("waiting_wh") / 1000).alias("max_waiting_kwh"), (F.max_by("waiting_wh", "ts") / 1000).alias("left_kwh"))
