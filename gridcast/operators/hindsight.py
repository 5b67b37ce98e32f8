"""Which throttle decisions would have been different with the telemetry that had arrived in time.

A decision for an interval is due when the interval ends. Telemetry that arrives later changes the
interval table, but could not have changed the decision. ``interval_versions`` keeps every state that an
interval's values went through as its rows arrived, and ``decisions_as_known`` reads off the newest state
of the newest interval at the moment of each decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions import decision
from gridcast.functions.timeparse import bucket_start
from gridcast.operators import control
from gridcast.operators import timeseries as tsops

KEYS = ("site_id",)

SIGNALS = {"known_pv_w": config.PV_COLUMN, "known_ev_w": config.DEMAND_COLUMN, "known_evs_connected": config.CONNECTED_COLUMN}


def interval_versions(clean: DataFrame, keys=KEYS, minutes: int = config.INTERVAL_MINUTES) -> DataFrame:
    """The values of every interval after each arrival of rows.

    ``known_from`` is the first interval whose decision could use them, ``n_new`` the number of rows that
    arrived for it. Rows are summed up by interval and arrival before any of them are ordered.
    """
    width = minutes * 60 * 1_000_000
    received = F.unix_micros("received_at")
    in_time_for = F.timestamp_micros(received + F.pmod(-received, F.lit(width)) - width)
    rows = tsops.site_totals(clean).withColumn("interval", bucket_start(F.col("ts"), minutes))
    pv, ev, connected = (F.col(c) for c in SIGNALS.values())
    arrived = rows.groupBy(*keys, "interval", F.greatest("interval", in_time_for).alias("known_from")).agg(
        F.count(F.lit(1)).alias("n_new"), F.sum(pv).alias("pv"), F.count(pv).alias("n_pv"), F.sum(ev).alias("ev"), F.max(connected).alias("connected"))
    so_far = Window.partitionBy(*keys, "interval").orderBy("known_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrived.select(
        *keys, F.col("interval").alias("ts"), "known_from", "n_new", F.try_divide(F.sum("pv").over(so_far), F.sum("n_pv").over(so_far)).alias("known_pv_w"),
        (F.sum("ev").over(so_far) / F.sum("n_new").over(so_far)).alias("known_ev_w"), F.max("connected").over(so_far).alias("known_evs_connected"))


def decisions_as_known(forecasts: DataFrame, versions: DataFrame, grid_limit: float = config.DEFAULT_GRID_LIMIT_W, keys=KEYS) -> DataFrame:
    """Every decision beside the one that the telemetry known at its time gives.

    ``n_missing`` counts the rows of the interval that arrived after its decision. ``versions`` comes from
    ``interval_versions`` and is read twice; pass a stored table.
    """
    final = control.decide(forecasts, [grid_limit], keys).select(*keys, "ts", F.col("status").alias("final_status"))
    late = versions.where("known_from > ts").groupBy(*keys, "ts").agg(F.sum("n_new").alias("n_missing"))
    due = final.join(late, [*keys, "ts"], "left").withColumnsRenamed({"ts": "at"})

    # Versions and decisions in order of time: what a decision knows is the newest value of the latest interval before it.
    events = versions.select(*keys, F.col("known_from").alias("at"), *[
        F.when(F.col(c).isNotNull(), F.struct("ts", "known_from", F.col(c).alias("value"))).alias(c) for c in SIGNALS])
    upto = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = events.withColumn("due", F.lit(False)).unionByName(due.withColumn("due", F.lit(True)), allowMissingColumns=True)
    known = rows.select(*keys, "at", "due", "final_status", "n_missing", *[F.max(c).over(upto)["value"].alias(c) for c in SIGNALS]).where("due")
    vehicles = decision.rounded_vehicles(F.col("known_evs_connected"))
    deficit = decision.deficit(F.col("known_pv_w"), F.col("known_ev_w"), F.lit(float(grid_limit)))
    status = F.when(vehicles.isNotNull(), decision.status(deficit, vehicles))
    return known.select(*keys, F.col("at").alias("ts"), "known_pv_w", "known_ev_w", vehicles.alias("known_evs_connected"),
                        status.alias("known_status"), "final_status", F.coalesce("n_missing", F.lit(0)).alias("n_missing"))
