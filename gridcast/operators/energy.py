"""Energy totals per site and local calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast import config
from gridcast.session import join_register

KEYS = ("site_id",)


def known_zone(text: Column) -> Column:
    """A time zone's name; UTC for null and for text that names no time zone."""
    name = F.trim(text)
    parses = F.concat(F.lit("2025-01-01 00:00:00 "), name).try_cast("timestamp").isNotNull()
    return F.when((name != "") & parses, name).otherwise(F.lit("UTC"))


def daily_energy_balance(intervals: DataFrame, sites: DataFrame, keys=KEYS, minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """Solar yield, charging energy and grid exchange of each local day, in kWh.

    Each interval counts as ``minutes`` at constant power, a missing PV output as 0, and belongs to
    the day in which it starts by the site's own clock, so the days of a change to or from daylight
    saving time are shorter or longer. ``solar_used_kwh`` is the part of the charging energy that the
    site's own panels delivered in the same interval. A site that is not registered counts as UTC.
    """
    zones = sites.select(*keys, known_zone(F.col("time_zone")).alias("_zone"))
    rows = join_register(intervals, zones, list(keys), "left")
    pv, ev = F.coalesce(config.PV_COLUMN, F.lit(0.0)), F.col(config.DEMAND_COLUMN)
    zero = F.lit(0.0)

    def kwh(watts: Column, name: str) -> Column:
        return (F.sum(watts) * (minutes / 60 / 1000)).alias(name)

    day = F.to_date(F.from_utc_timestamp("ts", F.coalesce("_zone", F.lit("UTC"))))
    days = rows.groupBy(*keys, day.alias("local_day")).agg(
        F.count(F.lit(1)).alias("n_intervals"), kwh(pv, "pv_kwh"), kwh(ev, "ev_kwh"),
        kwh(F.greatest(zero, ev - pv), "import_kwh"), kwh(F.greatest(zero, pv - ev), "export_kwh"),
        kwh(F.greatest(zero, F.least(pv, ev)), "solar_used_kwh"))
    return days.withColumn("solar_share", F.when(F.col("ev_kwh") != 0, F.col("solar_used_kwh") / F.col("ev_kwh")))
