"""Forecast evaluation: errors, their spread over seeds, time-of-day
breakdowns, a representative window and a block-bootstrap significance test.

All inputs are forecast tables (see ``gridcast.operators.forecast``), so any
forecaster, including deterministic stand-ins, can be evaluated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config

KEYS = ("site_id",)


def _target_rows(forecasts: DataFrame, keep) -> DataFrame:
    """One row per forecast row and target ('pv', 'ev') with the error."""
    stacked = F.explode(F.array(
        F.struct(F.lit("pv").alias("target"), (F.col("predicted_pv") - F.col("actual_pv")).alias("err")),
        F.struct(F.lit("ev").alias("target"), (F.col("predicted_ev") - F.col("actual_ev")).alias("err")),
    ))
    return forecasts.select(*keep, stacked.alias("_t")).select(*keep, "_t.target", "_t.err")


def _error_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.avg(F.abs("err")).alias("mae"),
            F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse")]


def forecast_errors(forecasts: DataFrame, keys=KEYS) -> DataFrame:
    """MAE and RMSE per site, model and target ('pv' or 'ev')."""
    rows = _target_rows(forecasts, [*keys, "model"])
    return rows.groupBy(*keys, "model", "target").agg(*_error_aggs())


def seed_metrics(forecasts: DataFrame, keys=KEYS) -> DataFrame:
    """MAE and RMSE per site, model, target and seed."""
    rows = _target_rows(forecasts, [*keys, "model", "seed"])
    return rows.groupBy(*keys, "model", "target", "seed").agg(*_error_aggs())


def seed_stability(forecasts: DataFrame, keys=KEYS) -> DataFrame:
    """Mean and sample std over seeds of the per-seed MAE and RMSE (the
    spread of the metrics, not the error of averaged predictions)."""
    per_seed = seed_metrics(forecasts, keys)
    return per_seed.groupBy(*keys, "model", "target").agg(
        F.count(F.lit(1)).cast("int").alias("n_seeds"),
        F.avg("mae").alias("mae"), F.stddev_samp("mae").alias("mae_std"),
        F.avg("rmse").alias("rmse"), F.stddev_samp("rmse").alias("rmse_std"))


def hour_bucket(ts: Column, hours: int) -> Column:
    return (F.floor(F.hour(ts) / hours) * hours).cast("int")


def feature_set_errors(forecasts: DataFrame, keys=KEYS) -> DataFrame:
    """Mean and spread over seeds of the errors of each ``feature_set`` and target."""
    per_seed = seed_metrics(forecasts.withColumn("model", F.col("feature_set")), keys)
    return per_seed.groupBy(*keys, F.col("model").alias("feature_set"), "target").agg(
        F.avg("mae").alias("mae"), F.stddev_samp("mae").alias("mae_std"),
        F.avg("rmse").alias("rmse"), F.stddev_samp("rmse").alias("rmse_std"))


def hour_range(bucket: Column, hours: int) -> Column:
    return F.format_string("%02d-%02d", bucket, F.pmod(bucket + hours, F.lit(24)))


def hourly_errors(forecasts: DataFrame, hours: int = config.HOUR_BUCKET_HOURS, keys=KEYS) -> DataFrame:
    """PV and EV MAE per site and time-of-day bucket of the feature time."""
    b = hour_bucket(F.col("ts"), hours)
    agg = forecasts.groupBy(*keys, b.alias("hour_bucket")).agg(
        F.avg(F.abs(F.col("predicted_pv") - F.col("actual_pv"))).alias("pv_mae"),
        F.avg(F.abs(F.col("predicted_ev") - F.col("actual_ev"))).alias("ev_mae"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(*keys, "hour_bucket", hour_range(F.col("hour_bucket"), hours).alias("hour_range"),
                      "pv_mae", "ev_mae", "n")


def _seed_std(c: str) -> Column:
    """Sample std over seeds, 0.0 for a single seed."""
    return F.when(F.count(F.lit(1)) > 1, F.stddev_samp(c)).otherwise(F.lit(0.0))


def hourly_errors_by_seed(forecasts: DataFrame, hours: int = config.HOUR_BUCKET_HOURS,
                          keys=KEYS) -> DataFrame:
    """Seed mean and spread of the per-seed bucket MAE; ``n`` is per seed."""
    b = hour_bucket(F.col("ts"), hours)
    per_seed = forecasts.groupBy(*keys, "seed", b.alias("hour_bucket")).agg(
        F.avg(F.abs(F.col("predicted_pv") - F.col("actual_pv"))).alias("pv_mae"),
        F.avg(F.abs(F.col("predicted_ev") - F.col("actual_ev"))).alias("ev_mae"),
        F.count(F.lit(1)).alias("n"))
    std = _seed_std
    agg = per_seed.groupBy(*keys, "hour_bucket").agg(
        F.avg("pv_mae").alias("pv_mae"), std("pv_mae").alias("pv_mae_std"),
        F.avg("ev_mae").alias("ev_mae"), std("ev_mae").alias("ev_mae_std"),
        F.max("n").alias("n"))
    return agg.select(*keys, "hour_bucket", hour_range(F.col("hour_bucket"), hours).alias("hour_range"),
                      "pv_mae", "pv_mae_std", "ev_mae", "ev_mae_std", "n")


def daily_peak_demand(forecasts: DataFrame, keys=KEYS) -> DataFrame:
    """Peak actual EV demand and row count per site and UTC day of the feature time."""
    return forecasts.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        F.max("actual_ev").alias("peak_ev_w"), F.count(F.lit(1)).alias("n"))


def representative_window(forecasts: DataFrame, window_days: int = config.REPRESENTATIVE_WINDOW_DAYS,
                          keys=KEYS) -> DataFrame:
    """The span of up to ``window_days`` days whose peak demand is closest to
    the median daily peak; the earliest end day wins ties.

    The trailing frame is fixed at ``window_days`` rows and only days with
    ``d`` full days up to them qualify, since ``d`` varies by site. Returns
    the bounds, ``d`` as ``window_days``, the row count and ``end_day``.
    """
    daily = daily_peak_demand(forecasts, keys)
    order = Window.partitionBy(*keys).orderBy("day")
    frame = order.rowsBetween(1 - window_days, Window.currentRow)
    site = Window.partitionBy(*keys)
    d = F.greatest(F.lit(1), F.least(F.lit(window_days), F.count(F.lit(1)).over(site)))
    daily = daily.select(
        *keys, "day", F.max("peak_ev_w").over(frame).alias("_rolling"),
        F.row_number().over(order).alias("_k"), d.alias("_d"),
        F.median("peak_ev_w").over(site).alias("_median"))
    candidates = daily.where(F.col("_k") >= F.col("_d"))
    best = candidates.groupBy(*keys).agg(
        F.min(F.struct(F.abs(F.col("_rolling") - F.col("_median")).alias("dist"),
                       F.col("day").alias("day"))).alias("_best"),
        F.first("_d").alias("_d"))
    span = forecasts.groupBy(*keys).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    end_day_ts = F.to_timestamp(F.col("_best.day"))
    w_end = F.least(F.col("_last"), end_day_ts + F.expr("INTERVAL 1 DAY"))
    bounds = best.join(span, list(keys)).select(
        *keys, end_day_ts.alias("end_day"), F.col("_d").cast("int").alias("window_days"),
        w_end.alias("window_end"), "_first")
    bounds = bounds.withColumn("window_start", F.greatest(
        F.col("_first"), F.col("window_end") - F.make_dt_interval(F.col("window_days")))).drop("_first")
    inside = forecasts.join(bounds, list(keys)).where(
        (F.col("ts") >= F.col("window_start")) & (F.col("ts") < F.col("window_end")))
    counts = inside.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_intervals"))
    out = bounds.join(counts, list(keys), "left")
    return out.select(*keys, "window_start", "window_end", "window_days",
                      F.coalesce("n_intervals", F.lit(0)).cast("bigint").alias("n_intervals"),
                      "end_day")


def window_errors(forecasts: DataFrame, window_days: int = config.REPRESENTATIVE_WINDOW_DAYS,
                  keys=KEYS) -> DataFrame:
    """Errors inside the representative window (mean and spread over seeds)
    with peak actuals in the window and over the whole horizon.

    ``window_end`` is one day before the end of the window, which is at most the
    last forecast's time."""
    win = representative_window(forecasts, window_days, keys)
    rows = forecasts.join(win.select(*keys, "window_start", F.col("window_end").alias("_we")), list(keys))
    inside = (F.col("ts") >= F.col("window_start")) & (F.col("ts") < F.col("_we"))
    seed = "seed" if "seed" in forecasts.columns else None
    group = [*keys, seed] if seed else list(keys)
    per_seed = rows.groupBy(*group).agg(
        F.count_if(inside).alias("n_intervals"),
        F.avg(F.when(inside, F.abs(F.col("predicted_pv") - F.col("actual_pv")))).alias("pv_mae"),
        F.avg(F.when(inside, F.abs(F.col("predicted_ev") - F.col("actual_ev")))).alias("ev_mae"),
        F.max(F.when(inside, F.col("actual_pv"))).alias("pv_peak_actual_w"),
        F.max(F.when(inside, F.col("actual_ev"))).alias("ev_peak_actual_w"),
        F.max("actual_pv").alias("pv_peak_actual_horizon_w"),
        F.max("actual_ev").alias("ev_peak_actual_horizon_w"))
    std = _seed_std
    agg = per_seed.groupBy(*keys).agg(
        F.max("n_intervals").alias("n_intervals"),
        F.avg("pv_mae").alias("pv_mae"), std("pv_mae").alias("pv_mae_std"),
        F.avg("ev_mae").alias("ev_mae"), std("ev_mae").alias("ev_mae_std"),
        *[F.max(c).alias(c) for c in ("pv_peak_actual_w", "ev_peak_actual_w",
                                       "pv_peak_actual_horizon_w", "ev_peak_actual_horizon_w")])
    out = agg.join(win.select(*keys, "window_start", "window_end"), list(keys))
    return out.select(*keys, "window_start", (F.col("window_end") - F.expr("INTERVAL 1 DAY")).alias("window_end"),
                      F.lit(window_days).cast("int").alias("window_days"),
                      F.col("n_intervals").cast("bigint").alias("n_intervals"),
                      "pv_mae", "pv_mae_std", "ev_mae", "ev_mae_std", "pv_peak_actual_w",
                      "ev_peak_actual_w", "pv_peak_actual_horizon_w", "ev_peak_actual_horizon_w")


BOOTSTRAP_SCHEMA = ("target string, point_estimate_w double, ci_lower_w double, ci_upper_w double, "
                    "confidence double, block_size long, n_resamples long, significant boolean")


def block_starts(seed: int, n_resamples: int, n_blocks: int, n_starts: int) -> np.ndarray:
    """Uniform block starts for every resample and block. The draws depend only on
    the arguments, never on partitioning or task order."""
    return np.random.default_rng(seed).integers(0, n_starts, (n_resamples, n_blocks))


def resample_means(x: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    """The mean of ``x`` in every resample of the given block starts.

    With prefix sums P, block j (length min(B, n - jB)) starting at s sums to
    P[s + L] - P[s]; a resample concatenates its blocks, truncated to n.
    """
    n = len(x)
    prefix = np.concatenate([[0.0], np.cumsum(x)])
    lengths = np.minimum(block, n - np.arange(starts.shape[1]) * block)
    return (prefix[starts + lengths[None, :]] - prefix[starts]).sum(axis=1) / n


def bootstrap_interval(x: np.ndarray, starts: np.ndarray, block: int, confidence: float):
    """Percentile interval of the resampled means."""
    alpha = (1.0 - confidence) / 2.0
    lo, hi = np.percentile(resample_means(x, starts, block), [100 * alpha, 100 * (1 - alpha)])
    return float(lo), float(hi)


def error_differences(forecasts_a: DataFrame, forecasts_b: DataFrame, keys=KEYS) -> DataFrame:
    """``x_pv`` and ``x_ev``: how much larger the absolute error of ``a`` is, by site and time."""
    pa = forecasts_a.select(*keys, "ts", F.col("predicted_pv").alias("_a_pv"),
                            F.col("predicted_ev").alias("_a_ev"), "actual_pv", "actual_ev")
    pb = forecasts_b.select(*keys, "ts", F.col("predicted_pv").alias("_b_pv"),
                            F.col("predicted_ev").alias("_b_ev"))
    return pa.join(pb, [*keys, "ts"]).select(
        *keys, "ts",
        (F.abs(F.col("actual_pv") - F.col("_a_pv")) - F.abs(F.col("actual_pv") - F.col("_b_pv"))).alias("x_pv"),
        (F.abs(F.col("actual_ev") - F.col("_a_ev")) - F.abs(F.col("actual_ev") - F.col("_b_ev"))).alias("x_ev"))


def bootstrap_resample_means(forecasts_a: DataFrame, forecasts_b: DataFrame, block: int = config.BOOTSTRAP_BLOCK,
                             resamples: int = config.BOOTSTRAP_RESAMPLES, seed: int = 42, keys=KEYS) -> DataFrame:
    """Every resample mean behind ``block_bootstrap``, which draws the same blocks for the same
    ``seed``: one row per site, target and resample. Sites with fewer than ``block`` rows have none."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        n = len(pdf)
        if n < block:
            return pd.DataFrame(columns=[*keys, "target", "resample", "mean_diff_w"])
        starts = block_starts(seed, resamples, math.ceil(n / block), n - block + 1)
        return pd.concat([pd.DataFrame({
            **{k: pdf[k].iloc[0] for k in keys}, "target": target, "resample": np.arange(resamples),
            "mean_diff_w": resample_means(pdf[f"x_{target}"].to_numpy(dtype=float), starts, block)}) for target in ("pv", "ev")])

    x = error_differences(forecasts_a, forecasts_b, keys)
    slots = 2 * x.sparkSession.sparkContext.defaultParallelism  # keeps sites apart, however small their rows
    key_fields = ", ".join(f"{k} string" for k in keys)
    return x.repartition(slots, *keys).groupBy(*keys).applyInPandas(
        run, f"{key_fields}, target string, resample int, mean_diff_w double")


def block_bootstrap(forecasts_a: DataFrame, forecasts_b: DataFrame, block: int = config.BOOTSTRAP_BLOCK,
                    resamples: int = config.BOOTSTRAP_RESAMPLES,
                    confidence: float = config.BOOTSTRAP_CONFIDENCE, seed: int = 42,
                    keys=KEYS) -> DataFrame:
    """Moving-block bootstrap interval of MAE(a) - MAE(b) per site and target.

    ``x = |actual - a| - |actual - b|`` in time order; positive means ``a`` is
    worse. Each resample draws ceil(n/B) block starts from 0..n-B,
    concatenates the blocks, truncates to n and takes the mean; both targets
    share the draws. Spark pairs the two forecasts by site and time and
    groups by site; each group (a site's test series, bounded by its time
    span) is resampled with prefix sums in one task. Fewer than B rows give
    null bounds.
    """
    x = error_differences(forecasts_a, forecasts_b, keys)
    key_fields = ", ".join(f"{k} string" for k in keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        n = len(pdf)
        starts = None
        if n >= block:
            starts = block_starts(seed, resamples, math.ceil(n / block), n - block + 1)
        out = []
        for target in ("pv", "ev"):
            xs = pdf[f"x_{target}"].to_numpy(dtype=float)
            lo = hi = sig = None
            if starts is not None:
                lo, hi = bootstrap_interval(xs, starts, block, confidence)
                sig = bool(lo > 0 or hi < 0)
            out.append({**{k: pdf[k].iloc[0] for k in keys}, "target": target,
                        "point_estimate_w": float(xs.mean()), "ci_lower_w": lo, "ci_upper_w": hi,
                        "confidence": confidence, "block_size": block, "n_resamples": resamples,
                        "significant": sig})
        return pd.DataFrame(out)

    slots = 2 * x.sparkSession.sparkContext.defaultParallelism  # keeps sites apart, however small their rows
    return x.repartition(slots, *keys).groupBy(*keys).applyInPandas(run, f"{key_fields}, {BOOTSTRAP_SCHEMA}")
