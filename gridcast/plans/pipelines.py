"""End-to-end batch runs built from the operators.

* ``throttle_risk_report``: raw telemetry to per-site throttling exposure
  under persistence forecasts, writing every intermediate table.
* ``full_training_run``: features, multi-seed boosted models, baselines,
  significance, control analytics, ablation, utilisation, saved models,
  report files and a nested per-site summary.
* ``model_roundtrip`` and ``live_replay_scoring``: saved seed-42 models are
  reloaded and used to score, the latter on each site's incident window.

Every run writes under a fresh folder in the shared checkpoint folder unless
an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import control, evaluate, features as feat, forecast, models, profile
from gridcast.operators import timeseries as tsops
from gridcast.plans import jobs, model_store
from gridcast.session import configure, new_run_dir
from gridcast.sources import tables, telemetry
from gridcast.sources.sinks import write_table

KEY = ["site_id"]


# ---------------------------------------------------------------- persistence exposure


def throttle_risk_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         limits=config.SWEEP_GRID_LIMITS_W) -> DataFrame:
    """Ingest, intervals, features, persistence forecasts, decisions and the
    grid-limit sweep, each written before the next step reads it."""
    configure(spark)
    run = out_dir or new_run_dir(spark, "throttle-risk")
    raw = tables.read_raw_telemetry(spark, data_dir)
    sites = tables.read_sites(spark, data_dir)
    telemetry.ingest(raw, sites, f"{run}/clean_telemetry", f"{run}/quarantine")
    clean = spark.read.parquet(f"{run}/clean_telemetry")
    intervals = write_table(tsops.interval_table(clean), f"{run}/intervals")
    features = write_table(feat.build_feature_table(intervals), f"{run}/features")
    forecasts = write_table(forecast.persistence_forecast(features), f"{run}/forecasts")
    decisions = write_table(control.control_decisions(forecasts, limits), f"{run}/decisions",
                            partition_by=["grid_limit_w"])
    return write_table(control.summarize(decisions), f"{run}/grid_sensitivity")


# ---------------------------------------------------------------- training run


def training_outputs(spark: SparkSession, data_dir: str, run: str, seeds=config.SEEDS,
                     grid_limit: float = config.DEFAULT_GRID_LIMIT_W, params=None) -> dict[str, DataFrame]:
    """Every report of a training run as lazy DataFrames over written inputs.

    Features are written once; boosted models come from the model store; the
    seed-42 forecasts drive the event logs, the sweep and the significance
    test, while seed-averaged figures use every seed.
    """
    configure(spark)
    f = write_table(jobs.feature_frame(spark, data_dir), f"{run}/features")
    trees = model_store.boosted_models(spark, data_dir, f, seeds, ("base", "full"), params)
    full = trees.where(F.col("feature_set") == "full")
    gbt = write_table(models.gbt_forecast(f, full), f"{run}/forecasts_gbt")
    ref = gbt.where(F.col("seed") == config.REFERENCE_SEED)
    pers = forecast.persistence_forecast(f)
    ridge = write_table(models.ridge_forecast(f), f"{run}/forecasts_ridge")
    base_fc = write_table(models.gbt_forecast(f, trees.where(F.col("feature_set") == "base"), "base"),
                          f"{run}/forecasts_gbt_base")

    ablation_rows = (base_fc.withColumn("model", F.lit("base"))
                     .unionByName(gbt.withColumn("model", F.lit("full"))))
    ablation = evaluate.seed_stability(ablation_rows).select(
        "site_id", F.col("model").alias("feature_set"), "target", "mae", "mae_std", "rmse", "rmse_std")
    events = control.throttle_events(ref, (grid_limit, config.STRICT_GRID_LIMIT_W)).drop("model", "seed")
    clean = jobs.clean_frame(spark, data_dir)
    return {
        "test_predictions": ref.select("site_id", F.col("ts").alias("_time"), "actual_pv", "predicted_pv",
                                       "actual_ev", "predicted_ev"),
        "feature_importance": models.feature_importance(full, f),
        "baseline_comparison": jobs.evaluate_models(f, full, gbt, ridge),
        "bootstrap_significance": write_table(evaluate.block_bootstrap(ref, pers), f"{run}/bootstrap"),
        "ablation_study": ablation,
        "grid_sensitivity": control.grid_limit_sweep(ref),
        "orchestrator_events": events,
        "hourly_error_breakdown": evaluate.hourly_errors_by_seed(gbt),
        "charger_utilization": profile.charger_utilization(clean),
        "control_summary": control.control_summary(ref, grid_limit),
        "persistence_control_summary": control.control_summary(pers, grid_limit),
        "event_summary": control.event_summary(ref, (grid_limit, config.STRICT_GRID_LIMIT_W)),
        "throttle_seed_spread": control.throttle_seed_spread(gbt, grid_limit),
        "decision_agreement": control.decision_agreement(ref, pers, grid_limit),
        "window_errors": evaluate.window_errors(gbt),
        "seed_stability": evaluate.seed_stability(gbt),
        "split_sizes": f.groupBy("site_id").agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test")),
        "ridge_forecasts": ridge,
        "trees": trees,
    }


REPORT_TABLES = ("test_predictions", "feature_importance", "baseline_comparison", "bootstrap_significance",
                 "ablation_study", "grid_sensitivity", "orchestrator_events", "hourly_error_breakdown",
                 "charger_utilization")


def write_report_files(outputs: dict[str, DataFrame], run: str) -> DataFrame:
    """Write each report as its own CSV folder; return name, path and rows."""
    spark = outputs["test_predictions"].sparkSession
    rows = []
    for name in REPORT_TABLES:
        df = outputs[name]
        if name == "orchestrator_events":
            path = f"{run}/reports/{name}"
            written = write_table(df, path, partition_by=["grid_limit_w"], fmt="csv")
        else:
            path = f"{run}/reports/{name}"
            written = write_table(df, path, fmt="csv")
        rows.append((name, path, written.count()))
    return spark.createDataFrame(rows, "report string, path string, n_rows long")


def summary_frame(outputs: dict[str, DataFrame]) -> DataFrame:
    """One nested record per site: split sizes, seed metrics, control
    statistics, agreement, window errors and significance."""
    def nest(df: DataFrame, name: str, by=("target",)) -> DataFrame:
        cols = [c for c in df.columns if c not in ("site_id",)]
        if by:
            entry = F.struct(*[c for c in cols if c not in by])
            return df.groupBy("site_id").agg(F.map_from_entries(F.collect_list(
                F.struct(F.col(by[0]).cast("string"), entry))).alias(name))
        return df.select("site_id", F.struct(*cols).alias(name))

    seeds = outputs["seed_stability"].drop("model")
    parts = [
        nest(outputs["split_sizes"], "split", by=()),
        nest(seeds, "gbt_seed_metrics"),
        nest(outputs["control_summary"], "control", by=()),
        nest(outputs["persistence_control_summary"], "persistence_control", by=()),
        nest(outputs["event_summary"], "events_per_limit", by=("grid_limit_w",)),
        nest(outputs["throttle_seed_spread"], "seed_spread", by=()),
        nest(outputs["decision_agreement"], "agreement_with_persistence", by=()),
        nest(outputs["window_errors"], "window_errors", by=()),
        nest(outputs["bootstrap_significance"], "significance"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "site_id", "left")
    return out


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report table of a training run as separate CSV files."""
    run = out_dir or new_run_dir(spark, "reports")
    return write_report_files(training_outputs(spark, data_dir, run), run)


def run_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nested per-site summary of a training run, written as JSON."""
    run = out_dir or new_run_dir(spark, "summary")
    summary = summary_frame(training_outputs(spark, data_dir, run))
    summary.write.mode("overwrite").json(f"{run}/summary")
    return spark.read.schema(summary.schema).json(f"{run}/summary")


def full_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main batch run: reports, saved seed-42 models and the summary."""
    run = out_dir or new_run_dir(spark, "training")
    outputs = training_outputs(spark, data_dir, run)
    write_report_files(outputs, run)
    ref_models = outputs["trees"].where((F.col("seed") == config.REFERENCE_SEED)
                                        & (F.col("feature_set") == "full"))
    model_store.save_models(ref_models, f"{run}/models")
    summary = summary_frame(outputs)
    summary.write.mode("overwrite").json(f"{run}/summary")
    return spark.read.schema(summary.schema).json(f"{run}/summary")


# ---------------------------------------------------------------- saved models


def reference_models(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """Seed-42 models on all features, from the model store."""
    return model_store.boosted_models(spark, data_dir, features, (config.REFERENCE_SEED,), ("full",))


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test split with the seed-42 models before and after a save
    and reload; the two predictions must be equal."""
    configure(spark)
    run = out_dir or new_run_dir(spark, "roundtrip")
    f = write_table(jobs.feature_frame(spark, data_dir), f"{run}/features")
    in_memory = models.gbt_fit(f, seeds=(config.REFERENCE_SEED,)).persist()
    model_store.save_models(in_memory, f"{run}/models")
    reloaded = model_store.load_models(spark, f"{run}/models")
    test = f.where(F.col("split") == "test")
    a = models.gbt_predict(test, in_memory).select("site_id", "ts", "predicted_pv", "predicted_ev")
    b = models.gbt_predict(test, reloaded).select(
        "site_id", "ts", F.col("predicted_pv").alias("reloaded_pv"), F.col("predicted_ev").alias("reloaded_ev"))
    return a.join(b, ["site_id", "ts"])


def live_replay_scoring(spark: SparkSession, data_dir: str, grid_limit: float = config.STRICT_GRID_LIMIT_W,
                        length: int = config.INCIDENT_WINDOW_INTERVALS, out_dir: str | None = None) -> DataFrame:
    """Reload the saved seed-42 models, find each site's incident window at
    the strict limit and emit one scored decision per interval in it.

    The window is chosen from a batch scoring of the test split, as an
    operator would to pick what to replay; the replayed intervals are then
    scored again from the reloaded models, row by row in time order.
    """
    configure(spark)
    run = out_dir or new_run_dir(spark, "replay")
    f = write_table(jobs.feature_frame(spark, data_dir), f"{run}/features")
    model_store.save_models(reference_models(spark, data_dir, f), f"{run}/models")
    saved = model_store.load_models(spark, f"{run}/models")
    batch = models.gbt_forecast(f, saved)
    window = control.incident_window(batch, grid_limit, length)
    test = f.where(F.col("split") == "test")
    rows = test.join(window.select("site_id", "window_start", "window_last"), "site_id").where(
        (F.col("ts") >= F.col("window_start")) & (F.col("ts") <= F.col("window_last")))
    scored = models.gbt_predict(rows, saved).drop("feature_set", "seed")
    fc = rows.join(scored, ["site_id", "ts"]).select(
        "site_id", "ts", "predicted_pv", "predicted_ev",
        F.col(config.TARGET_PV).alias("actual_pv"), F.col(config.TARGET_EV).alias("actual_ev"),
        F.col(config.CONNECTED_COLUMN).alias("evs_connected"))
    d = control.decide(fc, [grid_limit])
    actual = F.greatest(F.lit(0.0), F.col("actual_ev") - (F.col("actual_pv") + F.col("grid_limit_w")))
    return d.select("site_id", "ts", "grid_limit_w", "predicted_pv", "predicted_ev", "actual_pv", "actual_ev",
                    "evs_connected", "status", "deficit_w", "reduction_per_ev_w",
                    (actual > 0).alias("actual_over_limit"))
