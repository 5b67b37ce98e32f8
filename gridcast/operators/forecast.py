"""Forecasts of next-interval PV output and EV demand.

Every forecaster returns the same forecast table: one row per test row of the
feature table with ``model``, ``seed``, the two predictions, the two actuals
(which belong to ``ts`` + 15 minutes) and the current vehicle count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import config

KEYS = ("site_id",)

FORECAST_COLUMNS = ("ts", "model", "seed", "predicted_pv", "predicted_ev",
                    "actual_pv", "actual_ev", "evs_connected")


def forecast_frame(test_rows: DataFrame, model: str, seed: int, predicted_pv, predicted_ev,
                   keys=KEYS) -> DataFrame:
    """Shape test rows and two prediction expressions into the forecast table."""
    return test_rows.select(
        *keys, "ts", F.lit(model).alias("model"), F.lit(seed).cast("int").alias("seed"),
        predicted_pv.cast("double").alias("predicted_pv"),
        predicted_ev.cast("double").alias("predicted_ev"),
        F.col(config.TARGET_PV).alias("actual_pv"), F.col(config.TARGET_EV).alias("actual_ev"),
        F.col(config.CONNECTED_COLUMN).alias("evs_connected"),
    )


def persistence_forecast(features: DataFrame, keys=KEYS) -> DataFrame:
    """The next interval equals the current one (not lag 1), on test rows."""
    test = features.where(F.col("split") == "test")
    return forecast_frame(test, "persistence", 0, F.col(config.PV_COLUMN),
                          F.col(config.DEMAND_COLUMN), keys)
