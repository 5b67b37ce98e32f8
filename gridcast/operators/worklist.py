"""A worklist of chargers to inspect: those that drew power while their site showed no connected vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.timeparse import bucket_start

KEYS = ("site_id",)


def inspection_worklist(clean: DataFrame, decisions: DataFrame, keys=KEYS, minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """One row per site and charger behind its 'inspect' decisions (site, ts, status).

    The evidence of a decision is the telemetry of its interval or, after a silence, of the last
    earlier interval with rows, whose values were carried forward. A charger is involved if it drew
    power there. ``never_reports`` marks chargers without any connection reading, a likely cause.

    Telemetry is first reduced to one row per interval with each charger's highest power, so the
    search for the last interval with rows orders no raw readings.
    """
    ids = config.discover_charger_ids(clean.columns)
    present = set(clean.columns)

    def signal(i: int, name: str):
        column = f"charger_{i}_{name}"
        return F.col(column) if column in present else F.lit(None).cast("double")

    chargers = F.array(*[F.struct(F.lit(i).alias("charger_id"), F.max(signal(i, "power")).alias("power"),
                                  (F.count(signal(i, "connected")) > 0).alias("reports")) for i in ids])
    heard = clean.groupBy(*keys, bucket_start(F.col("ts"), minutes).alias("ts")).agg(chargers.alias("chargers"))
    inspected = decisions.where("status = 'inspect'").select(*keys, "ts", F.lit(True).alias("inspected"))
    site = Window.partitionBy(*keys)
    upto = site.orderBy("ts", F.col("inspected").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = [F.max(F.col("chargers")[n]["reports"]).over(site) for n in range(len(ids))]
    evidence = heard.unionByName(inspected, allowMissingColumns=True).select(
        *keys, "ts", "inspected", F.last("chargers", ignorenulls=True).over(upto).alias("chargers"), F.array(*reports).alias("reports"))
    involved = evidence.where("inspected").select(*keys, "ts", "reports", F.posexplode("chargers").alias("n", "charger")).where("charger.power > 0")
    return involved.groupBy(*keys, F.col("charger.charger_id").alias("charger_id")).agg(
        F.count(F.lit(1)).alias("n_inspections"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("charger.power").alias("max_power_w"), (~F.first(F.get("reports", F.col("n")))).alias("never_reports"))
