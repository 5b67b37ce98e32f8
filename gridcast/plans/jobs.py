"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads ``telemetry_raw`` and the registers from ``data_dir`` and
returns its result as a DataFrame. Jobs whose output is a table of record
(clean telemetry, quarantine, intervals, features, decisions, event logs,
sensitivity report) write it under a fresh folder in the cluster's shared
checkpoint folder and return the table read back, which also cuts lineage.
Other jobs stay lazy so Catalyst prunes the scan to the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import (backtest, cold_start, control, deferral, drift, energy, evaluate, features as feat, forecast,
                                hindsight, models, outages, profile, sequences, sessions, upsert, worklist)
from gridcast.operators import timeseries as tsops
from gridcast.plans import model_store
from gridcast.session import configure, new_run_dir
from gridcast.sources import tables, telemetry
from gridcast.sources.sinks import read_back, write_table

COMMON_CUTOFF = "2025-04-07 00:00:00"  # where all sites' rows are split at the same time


def _prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy clean telemetry of a data folder."""
    _prepare(spark)
    raw = tables.read_raw_telemetry(spark, data_dir)
    return telemetry.clean_telemetry(raw, tables.read_sites(spark, data_dir))


def interval_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsops.interval_table(clean_frame(spark, data_dir))


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_feature_table(interval_frame(spark, data_dir))


def persistence_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.persistence_forecast(feature_frame(spark, data_dir))


def _features_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once to the shared folder and read back.

    Jobs that use the features in several branches of one plan (baselines
    beside persistence, bounds joined back to rows, repeated fits) read this
    copy instead of recomputing the whole ingest-to-features pipeline per
    branch; it also cuts the lineage.
    """
    run = new_run_dir(spark, "features")
    return write_table(feature_frame(spark, data_dir), f"{run}/features")


def _persistence_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.persistence_forecast(_features_written(spark, data_dir))


# ---------------------------------------------------------------- ingest


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean telemetry (partitioned by date) and quarantine; return clean."""
    _prepare(spark)
    run = new_run_dir(spark, "ingest")
    raw = tables.read_raw_telemetry(spark, data_dir)
    sites = tables.read_sites(spark, data_dir)
    telemetry.ingest(raw, sites, f"{run}/clean_telemetry", f"{run}/quarantine")
    return read_back(spark, f"{run}/clean_telemetry", telemetry.clean_telemetry(raw, sites))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected rows with their reason."""
    _prepare(spark)
    run = new_run_dir(spark, "quarantine")
    raw = tables.read_raw_telemetry(spark, data_dir)
    bad = telemetry.quarantine(raw, tables.read_sites(spark, data_dir))
    return write_table(bad, f"{run}/quarantine")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    _prepare(spark)
    return telemetry.normalize_timestamps(tables.read_raw_telemetry(spark, data_dir))


# ---------------------------------------------------------------- series


def site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tsops.site_totals(clean_frame(spark, data_dir))
    return rows.select("row_id", "site_id", "ts", config.DEMAND_COLUMN, config.CONNECTED_COLUMN)


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsops.resample(clean_frame(spark, data_dir))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsops.gap_fill(tsops.resample(clean_frame(spark, data_dir)))


def build_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "intervals")
    return write_table(interval_frame(spark, data_dir), f"{run}/intervals")


def cyclical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tsops.cyclical_time(interval_frame(spark, data_dir))
    return df.select("site_id", "ts", *config.TIME_FEATURES)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tsops.lag_features(interval_frame(spark, data_dir))
    return df.select("site_id", "ts", *config.LAG_FEATURES)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tsops.rolling_mean(interval_frame(spark, data_dir))
    return df.select("site_id", "ts", *config.ROLLING_FEATURES)


def next_interval_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tsops.next_interval_targets(interval_frame(spark, data_dir))
    return df.select("site_id", "ts", config.TARGET_PV, config.TARGET_EV)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "features")
    return write_table(feature_frame(spark, data_dir), f"{run}/features")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.chronological_split(feature_frame(spark, data_dir))


def common_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.common_cutoff_split(feature_frame(spark, data_dir), COMMON_CUTOFF)


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.validation_flags(feature_frame(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.sequence_windows(feature_frame(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    return feat.standardize(f, feat.validation_flags(f))


# ---------------------------------------------------------------- control


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence_frame(spark, data_dir)


def control_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "decisions")
    d = control.control_decisions(persistence_frame(spark, data_dir))
    return write_table(d, f"{run}/decisions", partition_by=["grid_limit_w"])


def control_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.control_summary(persistence_frame(spark, data_dir))


def grid_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "sensitivity")
    sweep = control.grid_limit_sweep(persistence_frame(spark, data_dir))
    return write_table(sweep, f"{run}/grid_sensitivity")


def throttle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one event log per limit (5000 W and 1000 W) and return them together."""
    run = new_run_dir(spark, "events")
    ev = control.throttle_events(persistence_frame(spark, data_dir)).drop("model", "seed")
    return write_table(ev, f"{run}/throttle_events", partition_by=["grid_limit_w"])


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.event_summary(persistence_frame(spark, data_dir))


def decision_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence decisions against decisions with perfect hindsight at 5000 W."""
    return control.hindsight_agreement(persistence_frame(spark, data_dir))


def incident_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.incident_window(_persistence_written(spark, data_dir))


def telemetry_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of each site, with the throttle decisions at 5000 W that fell into them."""
    decisions = control.decide(persistence_frame(spark, data_dir), [config.DEFAULT_GRID_LIMIT_W])
    return outages.telemetry_outages(clean_frame(spark, data_dir), decisions)


def inspection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargers that drew power while their site showed no vehicle, from the 'inspect' decisions at 1000 W."""
    decisions = control.decide(persistence_frame(spark, data_dir), [config.STRICT_GRID_LIMIT_W])
    return worklist.inspection_worklist(clean_frame(spark, data_dir), decisions)


def decisions_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions at 5000 W beside those that the telemetry received in time would have given."""
    run = new_run_dir(spark, "as-known")
    versions = write_table(hindsight.interval_versions(clean_frame(spark, data_dir)), f"{run}/interval_versions")
    return hindsight.decisions_as_known(persistence_frame(spark, data_dir), versions)


def deferred_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much charging would have to wait, and how long, if grid import were held to each limit."""
    return deferral.deferred_charging(interval_frame(spark, data_dir))


# ---------------------------------------------------------------- profiling


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar yield, charging energy and grid exchange per site and local day."""
    return energy.daily_energy_balance(interval_frame(spark, data_dir), tables.read_sites(spark, data_dir))


def signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each signal's distribution has moved from the training to the test period."""
    return drift.signal_drift(feature_frame(spark, data_dir))


def discover_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.discover_chargers(clean_frame(spark, data_dir))


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_raw_telemetry(_prepare(spark), data_dir)
    return profile.telemetry_coverage(telemetry.valid_rows(raw, tables.read_sites(spark, data_dir)))


def read_charger_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.charger_meters(clean_frame(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return profile.latest_rows(clean_frame(spark, data_dir), n)


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.time_slice(clean_frame(spark, data_dir), "2025-02-01", "2025-02-28")


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.signal_profile(feature_frame(spark, data_dir))


def signal_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.signal_profile_approx(clean_frame(spark, data_dir))


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.signal_correlation(feature_frame(spark, data_dir))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every vehicle's stay at a charger."""
    run = new_run_dir(spark, "sessions")
    return write_table(sessions.charging_sessions(clean_frame(spark, data_dir)), f"{run}/charging_sessions")


def charger_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.charger_utilization(clean_frame(spark, data_dir))


def charger_utilization_by_register(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_frame(spark, data_dir)
    return profile.charger_utilization_by_register(clean, tables.read_chargers(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _prepare(spark)
    raw = tables.read_raw_telemetry(spark, data_dir)
    classified = telemetry.classify(raw, tables.read_sites(spark, data_dir))
    return profile.data_quality_report(classified)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrival_profile(clean_frame(spark, data_dir))


def stream_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.lateness_audit(clean_frame(spark, data_dir), grace_minutes=10)


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_frame(spark, data_dir)
    return profile.register_reconciliation(clean, tables.read_sites(spark, data_dir),
                                           tables.read_chargers(spark, data_dir))


# ---------------------------------------------------------------- evaluation


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ridge_forecast(_features_written(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    both = forecast.persistence_forecast(f).unionByName(models.ridge_forecast(f))
    return evaluate.forecast_errors(both)


def hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.hourly_errors(persistence_frame(spark, data_dir))


def daily_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.daily_peak_demand(persistence_frame(spark, data_dir))


def representative_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.representative_window(_persistence_written(spark, data_dir)).drop("end_day")


def window_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.window_errors(_persistence_written(spark, data_dir))


def block_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence (a) against ridge (b); positive estimates mean persistence is worse."""
    f = _features_written(spark, data_dir)
    return evaluate.block_bootstrap(forecast.persistence_forecast(f), models.ridge_forecast(f))


def bootstrap_resample_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resample mean behind ``block_bootstrap``."""
    f = _features_written(spark, data_dir)
    return evaluate.bootstrap_resample_means(forecast.persistence_forecast(f), models.ridge_forecast(f))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly errors of ridge models fitted on all earlier weeks, beside persistence."""
    return backtest.walk_forward_backtest(_features_written(spark, data_dir))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each site by models trained on all other sites up to the common cutoff."""
    f = _features_written(spark, data_dir)
    split = F.when(F.col("ts") < F.to_timestamp(F.lit(COMMON_CUTOFF)), "train").otherwise("test")
    return cold_start.cold_start_forecast(f.withColumn("split", split))


def supplied_network_forecast(spark: SparkSession, data_dir: str, networks=None) -> DataFrame:
    """Forecasts of the caller's sequence models, one for each target; by default small fixed ones."""
    networks = networks or {"pv": sequences.last_steps_network(config.PV_COLUMN), "ev": sequences.last_steps_network(config.DEMAND_COLUMN)}
    run = new_run_dir(spark, "sequences")
    windows = write_table(feat.sequence_windows(feature_frame(spark, data_dir)), f"{run}/windows")
    return sequences.score_sequences(windows, networks)


# ---------------------------------------------------------------- boosted trees


def fitted_trees(spark: SparkSession, data_dir: str, features: DataFrame, seeds=config.SEEDS,
                 feature_sets=("full",), params=None) -> DataFrame:
    """Boosted ensembles of the data folder, from the model store (fitted if missing)."""
    return model_store.boosted_models(spark, data_dir, features, seeds, feature_sets, params)


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    trees = fitted_trees(spark, data_dir, f, seeds=(config.REFERENCE_SEED,))
    return models.gbt_forecast(f, trees)


def multi_seed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    return models.gbt_forecast(f, fitted_trees(spark, data_dir, f))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    return models.feature_importance(fitted_trees(spark, data_dir, f), f)


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    out = evaluate.seed_stability(models.gbt_forecast(f, fitted_trees(spark, data_dir, f)))
    return out.select("site_id", "target", "n_seeds", "mae", "mae_std", "rmse", "rmse_std")


def hourly_errors_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    return evaluate.hourly_errors_by_seed(models.gbt_forecast(f, fitted_trees(spark, data_dir, f)))


def throttle_seed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    return control.throttle_seed_spread(models.gbt_forecast(f, fitted_trees(spark, data_dir, f)))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-averaged errors of the 11 base features against all 22."""
    f = _features_written(spark, data_dir)
    trees = fitted_trees(spark, data_dir, f, feature_sets=("base", "full"))
    parts = [models.gbt_forecast(f, trees, fs).withColumn("feature_set", F.lit(fs)) for fs in ("base", "full")]
    return evaluate.feature_set_errors(parts[0].unionByName(parts[1]))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features_written(spark, data_dir)
    trees = fitted_trees(spark, data_dir, f)
    return evaluate_models(f, trees)


def evaluate_models(f: DataFrame, trees: DataFrame, gbt_forecasts: DataFrame | None = None,
                    ridge_forecasts: DataFrame | None = None) -> DataFrame:
    """Errors and sizes of boosted trees (seed spread), ridge and persistence.

    Already scored boosted or ridge forecasts of the same features may be
    passed in to avoid scoring again.
    """
    scored = gbt_forecasts if gbt_forecasts is not None else models.gbt_forecast(f, trees)
    gbt = evaluate.seed_stability(scored).join(
        models.gbt_sizes(trees), ["site_id", "target"], "left")
    ridge = ridge_forecasts if ridge_forecasts is not None else models.ridge_forecast(f)
    base = evaluate.forecast_errors(forecast.persistence_forecast(f).unionByName(ridge))
    sizes = models.ridge_sizes(f)
    base = base.join(sizes, "site_id", "left").withColumn(
        "n_parameters", F.when(F.col("model") == "persistence", F.lit(0.0)).otherwise(F.col("n_parameters")))
    cols = ["site_id", "model", "target", "mae", "rmse", "n_parameters", "mae_std", "rmse_std",
            "n_parameters_std"]
    base = base.select("site_id", "model", "target", "mae", "rmse", "n_parameters",
                       F.lit(None).cast("double").alias("mae_std"), F.lit(None).cast("double").alias("rmse_std"),
                       F.lit(None).cast("double").alias("n_parameters_std"))
    return gbt.select(*cols).unionByName(base)


# ---------------------------------------------------------------- merge


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clean telemetry into a latest-version table and return it.

    Rows that arrived within a day of their measurement come first and make the table; the later
    ones are merged into it, and merged once more, as after a failure, which changes nothing.
    """
    raw = tables.read_raw_telemetry(_prepare(spark), data_dir)
    clean = telemetry.valid_rows(raw, tables.read_sites(spark, data_dir))  # copies are versions too, of which the merge keeps one
    run = new_run_dir(spark, "latest")
    target = f"{run}/latest_readings"
    shards = telemetry.shards_for(raw)
    late = F.coalesce(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 1 DAY"), F.lit(False))
    stragglers = write_table(clean.where(late), f"{run}/stragglers")
    for n, batch in enumerate([clean.where(~late), stragglers, stragglers]):
        upsert.merge_into(spark, batch, target, upsert.staging_folder(target, n), shards=shards)
    return read_back(spark, target, clean)
