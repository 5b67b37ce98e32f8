"""The per-interval throttling rule as column expressions.

deficit   = max(0, predicted_ev - (predicted_pv + grid_limit))
connected = evs_connected rounded half to even
deficit = 0                 -> stable
deficit > 0, connected <= 0 -> inspect   (demand forecast without a vehicle)
deficit > 0, connected > 0  -> throttle, reduction_per_ev = deficit / connected

A decision never depends on another row, so the rule is a projection and any
number of limits can be evaluated in one pass by making the limit a column.
A null forecast gives a null status and stays out of the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deficit(predicted_pv: Column, predicted_ev: Column, grid_limit: Column) -> Column:
    raw = predicted_ev - (predicted_pv + grid_limit)
    return F.when(raw.isNotNull(), F.greatest(F.lit(0.0), raw))


def rounded_vehicles(evs_connected: Column) -> Column:
    """Vehicle count rounded half to even, as a long."""
    return F.rint(evs_connected).cast("bigint")


def status(deficit_w: Column, vehicles: Column) -> Column:
    return (
        F.when(deficit_w.isNull(), F.lit(None).cast("string"))
        .when(deficit_w == 0, F.lit("stable"))
        .when(vehicles.isNull() | (vehicles <= 0), F.lit("inspect"))
        .otherwise(F.lit("throttle"))
    )


def reduction_per_ev(deficit_w: Column, vehicles: Column, status_col: Column) -> Column:
    return F.when(status_col == "throttle", deficit_w / vehicles)


def decide(df, predicted_pv: str = "predicted_pv", predicted_ev: str = "predicted_ev",
           evs_connected: str = "evs_connected", grid_limit: str = "grid_limit_w",
           prefix: str = ""):
    """Add ``deficit_w``, rounded ``evs_connected``, ``status`` and ``reduction_per_ev_w``."""
    d = deficit(F.col(predicted_pv), F.col(predicted_ev), F.col(grid_limit))
    v = rounded_vehicles(F.col(evs_connected))
    out = df.withColumns({f"{prefix}deficit_w": d, f"{prefix}vehicles": v})
    st = status(F.col(f"{prefix}deficit_w"), F.col(f"{prefix}vehicles"))
    out = out.withColumn(f"{prefix}status", st)
    return out.withColumn(
        f"{prefix}reduction_per_ev_w",
        reduction_per_ev(F.col(f"{prefix}deficit_w"), F.col(f"{prefix}vehicles"),
                         F.col(f"{prefix}status")),
    )
