"""Reports on small rows made up for the tests, with results worked out by hand."""

import json
import math
import tempfile
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import control, drift, energy, evaluate, outages, profile
from gridcast.plans import jobs, pipelines

START = datetime(2025, 3, 1)
FORECASTS = ("site_id string, ts timestamp, model string, seed int, predicted_pv double, predicted_ev double, actual_pv double, "
             "actual_ev double, evs_connected double")


def forecasts(spark, rows, model="gbt"):
    """Rows of (hour, seed, predicted_pv, predicted_ev, actual_pv, actual_ev) at a site with two vehicles."""
    return spark.createDataFrame([("s", START + timedelta(hours=h), model, seed, *map(float, values), 2.0) for h, seed, *values in rows], FORECASTS)


SEEDED = [(1, 42, 10, 9000, 0, 8000), (2, 42, 0, 100, 30, 9000), (7, 42, 5, 7000, 5, 100),
          (1, 43, 4, 100, 0, 8000), (2, 43, 0, 9000, 30, 9000), (7, 43, 5, 100, 5, 100)]


def test_hourly_errors_by_seed(spark):
    got = {r.hour_range: r for r in evaluate.hourly_errors_by_seed(forecasts(spark, SEEDED)).collect()}
    night = got["00-06"]  # per seed: PV (10 + 30) / 2 and (4 + 30) / 2, EV (1000 + 8900) / 2 and (7900 + 0) / 2
    assert (night.pv_mae, night.ev_mae, night.n) == (18.5, 4450.0, 2)
    assert night.pv_mae_std == pytest.approx(3 / math.sqrt(2)) and night.ev_mae_std == pytest.approx(1000 / math.sqrt(2))
    assert (got["06-12"].ev_mae, got["06-12"].n) == (3450.0, 1)


def test_throttle_seed_spread(spark):
    row, = control.throttle_seed_spread(forecasts(spark, SEEDED)).collect()
    assert (row.seeds, row.n_throttle_per_seed, row.n_genuine_risk_per_seed) == ([42, 43], [2, 1], [1, 1])
    assert (row.n_throttle_min, row.n_throttle_max) == (1, 2)


def test_feature_set_errors(spark):
    base = forecasts(spark, SEEDED).withColumn("feature_set", F.lit("base"))
    full = base.withColumns({"feature_set": F.lit("full"), "predicted_pv": F.col("actual_pv")})
    got = {(r.feature_set, r.target): r for r in evaluate.feature_set_errors(base.unionByName(full)).collect()}
    assert got["full", "pv"].mae == 0 and got["full", "pv"].rmse_std == 0
    assert got["base", "pv"].mae == pytest.approx((40 / 3 + 34 / 3) / 2)
    assert got["base", "pv"].rmse == pytest.approx((math.sqrt(1000 / 3) + math.sqrt(916 / 3)) / 2)
    assert got["base", "ev"].mae_std == got["full", "ev"].mae_std > 0


def test_model_comparison(spark):
    """Two trees of 3 and 5 nodes per seed; persistence is exact for PV."""
    n = 6
    features = spark.createDataFrame([("s", START + timedelta(hours=h), "test", float(h), float(h * h)) for h in range(n)], "site_id string, ts timestamp, split string, a double, b double")
    features = features.withColumns({**{c: F.lit(1.0) for c in config.ALL_FEATURES if c != "humidity"}, "humidity": F.lit(None).cast("double"),
                                     config.PV_COLUMN: F.col("a"), config.DEMAND_COLUMN: F.col("b"),
                                     config.TARGET_PV: F.col("a"), config.TARGET_EV: F.col("b") + 2})
    nodes = [("s", t, seed, "full", 0.0, tree, k, None, 0.0, -1, -1, 0.0, 0.0) for t in ("pv", "ev") for seed in (42, 43) for tree in (0, 1)
             for k in range(3 + 2 * tree + (seed - 42) * 2)]
    trees = spark.createDataFrame(nodes, jobs.models.TREE_SCHEMA)
    ridge = forecasts(spark, [(h, 0, h + 3, 1, h, 1) for h in range(n)], "ridge")
    got = {(r.model, r.target): r for r in jobs.evaluate_models(features, trees, forecasts(spark, SEEDED), ridge).collect()}
    assert (got["persistence", "pv"].mae, got["persistence", "ev"].rmse, got["persistence", "ev"].n_parameters) == (0, 2, 0)
    assert (got["ridge", "pv"].mae, got["ridge", "pv"].n_parameters, got["ridge", "pv"].mae_std) == (3, 22, None)
    assert (got["gbt", "pv"].n_parameters, got["gbt", "pv"].n_parameters_std) == (10, pytest.approx(4 / math.sqrt(2)))
    assert got["gbt", "pv"].mae == pytest.approx(37 / 3)


def test_report_files_and_summary(spark):
    out = tempfile.mkdtemp(prefix="gridcast-reports-")
    tables = {name: spark.createDataFrame([("s", float(k), k) for k in range(i + 1)], "site_id string, grid_limit_w double, v int")
              for i, name in enumerate(pipelines.REPORT_TABLES)}
    listed = {r.report: r for r in pipelines.write_report_files(tables, f"{out}/run").collect()}
    assert {name: r.n_rows for name, r in listed.items()} == {name: i + 1 for i, name in enumerate(pipelines.REPORT_TABLES)}
    for name, r in listed.items():
        assert sorted(map(tuple, spark.read.option("header", True).csv(r.path).select("v").collect())) == [(str(k),) for k in range(r.n_rows)]

    one = spark.createDataFrame([("s", 3), ("t", 4)], "site_id string, n int")
    by_target = spark.createDataFrame([("s", "pv", 1.5), ("s", "ev", 2.5)], "site_id string, target string, mae double")
    by_limit = spark.createDataFrame([("s", 1000.0, 7)], "site_id string, grid_limit_w double, n_events int")
    names = ("split_sizes", "control_summary", "persistence_control_summary", "throttle_seed_spread", "decision_agreement", "window_errors")
    parts = {**dict.fromkeys(names, one), "seed_stability": by_target.withColumn("model", F.lit("gbt")), "event_summary": by_limit, "bootstrap_significance": by_target}
    got = {json.loads(r)["site_id"]: json.loads(r) for r in pipelines.summary_frame(parts).toJSON().collect()}
    assert got["s"]["gbt_seed_metrics"] == {"pv": {"mae": 1.5}, "ev": {"mae": 2.5}} and got["s"]["events_per_limit"] == {"1000.0": {"n_events": 7}}
    assert got["s"]["window_errors"] == {"n": 3} and got["t"]["split"] == {"n": 4} and "significance" not in got["t"]


def test_days_follow_the_sites_clock(spark):
    """Berlin loses an hour on 2025-03-30 and gains one on 2025-10-26."""
    rows = spark.range(0, 96 * 240).selectExpr("timestamp'2025-03-15 00:00:00' + make_interval(0, 0, 0, 0, 0, id * 15) AS ts", "4000D AS total_ev_power_demand")
    intervals = rows.withColumns({"pv_w": F.when(F.hour("ts") >= 12, 5000.0), "site_id": F.explode(F.array(F.lit("berlin"), F.lit("nowhere"), F.lit("new")))})
    sites = spark.createDataFrame([("berlin", "Europe/Berlin"), ("nowhere", "no such zone")], "site_id string, time_zone string")
    got = {(r.site_id, r.local_day): r for r in energy.daily_energy_balance(intervals, sites).collect()}
    assert [got["berlin", d].n_intervals for d in (date(2025, 3, 29), date(2025, 3, 30), date(2025, 10, 26))] == [96, 92, 100]
    assert {r.n_intervals for (s, _), r in got.items() if s != "berlin"} == {96}
    day = got["nowhere", date(2025, 4, 1)]
    assert (day.pv_kwh, day.ev_kwh, day.import_kwh, day.export_kwh, day.solar_used_kwh, day.solar_share) == pytest.approx((60, 96, 48, 12, 48, 0.5))


def test_drift_ignores_scale_and_rounding(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(0, 3, 400), 1)
    rows = [("s", "train" if i < 300 else "test", float(v), float(v / 3 + 1e5 / 3 + (i % 2) * 1e-11), 0.1 + 0.2 if i % 2 else 0.3, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "site_id string, split string, x double, moved double, same double, missing double")
    got = {r.signal: r for r in drift.signal_drift(df, ("x", "moved", "same", "missing")).collect()}
    want = max(abs((values[:300] <= v).mean() - (values[300:] <= v).mean()) for v in values)
    assert set(got) == {"x", "moved", "same"} and got["same"].ks == 0
    assert got["x"].ks == pytest.approx(want) and got["moved"].ks == pytest.approx(want)
    assert (got["x"].n_train, got["x"].n_test, got["x"].mean_test) == (300, 100, pytest.approx(values[300:].mean()))


def test_outages_with_and_without_throttling(spark):
    minutes = [0, 14, 50, 61, 200]  # intervals 0, 3, 4 and 13: silent in 1-2 and 5-12
    clean = spark.createDataFrame([("s", START + timedelta(minutes=m)) for m in minutes], "site_id string, ts timestamp")
    decisions = spark.createDataFrame([("s", START + timedelta(minutes=15 * k), status) for k, status in
                                       [(0, "throttle"), (1, "stable"), (2, "inspect"), (5, "throttle"), (12, "throttle"), (13, "throttle")]], "site_id string, ts timestamp, status string")
    got = sorted(map(tuple, outages.telemetry_outages(clean, decisions).collect()))
    at = lambda k: START + timedelta(minutes=15 * k)
    assert got == [("s", at(1), at(3), 2, 36 * 60.0, 0), ("s", at(5), at(13), 8, 139 * 60.0, 2)]


def test_resample_means_of_a_single_block_equal_the_estimate(spark):
    one = forecasts(spark, [(h, 0, h, 2 * h, 0, 0) for h in range(6)])
    other = forecasts(spark, [(h, 0, 1, 1, 0, 0) for h in range(6)])
    means = evaluate.bootstrap_resample_means(one, other, block=6, resamples=5).collect()
    assert sorted((r.target, r.resample, r.mean_diff_w) for r in means) == [(t, k, v) for t, v in (("ev", 4.0), ("pv", 1.5)) for k in range(5)]
    assert evaluate.bootstrap_resample_means(one, other, block=7, resamples=5).count() == 0


def test_coverage_counts_re_sent_rows_once_and_any_number_of_chargers(spark):
    ids = range(1, 71)
    signals = ", ".join(f"charger_{i}_power double, charger_{i}_connected double" for i in ids)
    powers = {"a": {1: 5.0, 64: 0.0}, "b": {}}  # charger 70 of site a only tells whether a vehicle is connected
    rows = [(site, row_id, START + timedelta(hours=row_id), *(v for i in ids for v in (powers[site].get(i), 1.0 if site == "a" and i == 70 else None)))
            for site, row_id in [("a", 1), ("a", 2), ("a", 2), ("b", 2), ("b", 3), ("b", 3)]]
    found = profile.telemetry_coverage(spark.createDataFrame(rows, f"site_id string, row_id long, ts timestamp, {signals}"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 3, 2, START + timedelta(hours=1), START + timedelta(hours=2)), ("b", 0, 2, START + timedelta(hours=2), START + timedelta(hours=3))]
