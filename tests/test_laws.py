"""Laws the jobs must satisfy on the sample tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import models, profile, upsert
from gridcast.plans import jobs, model_store, pipelines
from gridcast.session import new_run_dir
from gridcast.sources import tables, telemetry


def test_sweep_counts_and_monotonic(spark, small_dir):
    rows = jobs.grid_limit_sweep(spark, small_dir).collect()
    by_site = {}
    for r in rows:
        assert r.n_stable + r.n_throttle + r.n_inspect == r.n_intervals
        by_site.setdefault(r.site_id, []).append((r.grid_limit_w, r.n_throttle + r.n_inspect))
    for site, vals in by_site.items():
        vals.sort()
        assert [v for _, v in vals] == sorted((v for _, v in vals), reverse=True), site
        assert len(vals) == len(config.SWEEP_GRID_LIMITS_W)


def test_clean_and_quarantine_cover_each_row_id_once(spark, odd_dir):
    raw = tables.read_raw_telemetry(spark, odd_dir)
    sites = tables.read_sites(spark, odd_dir)
    clean = telemetry.clean_telemetry(raw, sites).select("row_id")
    bad = telemetry.quarantine(raw, sites).select("row_id")
    both = clean.unionByName(bad)
    assert both.count() == both.distinct().count() == raw.select("row_id").distinct().count()
    q = jobs.data_quality_report(spark, odd_dir).collect()
    assert all(r.n_distinct == r.n_clean + r.n_quarantined for r in q)


def test_merge_is_order_independent_and_idempotent(spark, small_dir):
    clean = jobs.clean_frame(spark, small_dir)
    parts = [clean.where(F.pmod(F.col("row_id"), F.lit(3)) == k) for k in range(3)]
    run = new_run_dir(spark, "merge-test")
    one = f"{run}/one"
    upsert.merge_into(spark, clean, one, upsert.staging_folder(one, 0))
    many = f"{run}/many"
    for n, part in enumerate([parts[2], parts[0], parts[1], parts[0]]):
        upsert.merge_into(spark, part, many, upsert.staging_folder(many, n))
    a = spark.read.parquet(one).select(*clean.columns)
    b = spark.read.parquet(many).select(*clean.columns)
    assert a.count() == b.count() == a.select("site_id", "ts").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_repeated_merge_rewrites_nothing(spark, small_dir, tmp_path):
    clean, target = jobs.clean_frame(spark, small_dir), str(tmp_path / "latest")
    late = clean.where(F.pmod(F.col("row_id"), F.lit(3)) == 0)
    upsert.merge_into(spark, clean.where(F.pmod(F.col("row_id"), F.lit(3)) != 0), target, upsert.staging_folder(target, 0))
    files = []
    for n in (1, 2):
        upsert.merge_into(spark, late, target, upsert.staging_folder(target, n))
        files.append({p.name for p in (tmp_path / "latest").rglob("*.parquet")})
    assert files[0] == files[1]


def test_correlation_is_symmetric_and_bounded(spark, small_dir):
    rows = jobs.signal_correlation(spark, small_dir).collect()
    got = {(r.site_id, r.x, r.y): r.corr for r in rows}
    for (site, x, y), v in got.items():
        assert got[(site, y, x)] == v
        assert v is None or -1.0 <= v <= 1.0
        if x == y and v is not None:
            assert v == 1.0


def test_approximate_quantiles_rank_error(spark, small_dir):
    approx = {(r.site_id, r.signal, r.q): (r.n, r.value) for r in jobs.signal_profile_approx(spark, small_dir).collect()}
    pdf = profile.tsops.site_totals(jobs.clean_frame(spark, small_dir)).select(
        "site_id", "pv_w", "total_ev_power_demand").toPandas()
    for (site, signal, q), (n, value) in approx.items():
        vals = np.sort(pdf.loc[pdf.site_id == site, signal].dropna().to_numpy())
        assert n == len(vals)
        if n == 0:
            assert value is None
            continue
        target = math.ceil(q * n)
        ranks = np.flatnonzero(vals == value) + 1
        assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_ridge_matches_closed_form(spark, small_dir):
    f = jobs.feature_frame(spark, small_dir).cache()
    site = f.select("site_id").first().site_id
    pdf = f.where(F.col("site_id") == site).toPandas()
    model = models.ridge_fit(f.where(F.col("site_id") == site))
    preds = models.ridge_predict(f.where((F.col("site_id") == site) & (F.col("split") == "test")), model)
    got = preds.orderBy("ts").toPandas()
    train = pdf[pdf.split == "train"]
    cols = [c for c in config.ALL_FEATURES if train[c].notna().any()]
    mu, sd = train[cols].mean(), train[cols].std(ddof=0).replace(0, 1)
    z = ((train[cols] - mu) / sd).to_numpy()
    y = train[config.TARGET_PV].to_numpy()
    w = np.linalg.solve(z.T @ z + np.eye(len(cols)), z.T @ (y - y.mean()))
    test = pdf[pdf.split == "test"].sort_values("ts")
    expected = ((test[cols] - mu) / sd).to_numpy() @ w + y.mean()
    assert np.allclose(got["predicted_pv"].to_numpy(), expected, rtol=1e-6, atol=1e-6)


def test_boosted_forecast_beats_training_mean(spark, small_dir):
    fc = jobs.boosted_forecast(spark, small_dir).toPandas()
    f = jobs.feature_frame(spark, small_dir).toPandas()
    for site, g in fc.groupby("site_id"):
        mean = f[(f.site_id == site) & (f.split == "train")][config.TARGET_PV].mean()
        assert np.mean(np.abs(g.predicted_pv - g.actual_pv)) < np.mean(np.abs(mean - g.actual_pv)), site


def test_importances_sum_to_one(spark, small_dir):
    f = jobs.feature_frame(spark, small_dir)
    trees = model_store.boosted_models(spark, small_dir, f, (config.REFERENCE_SEED,))
    imp = models.feature_importance(trees, f).toPandas()
    sums = imp.groupby(["site_id", "target"]).importance.sum()
    assert np.allclose(sums.to_numpy(), 1.0)
    assert (imp.importance >= 0).all()
    assert (imp.groupby(["site_id", "target"])["rank"].min() == 1).all()


def test_reloaded_models_predict_the_same(spark, small_dir):
    rows = pipelines.model_roundtrip(spark, small_dir).collect()
    assert rows
    assert all(r.predicted_pv == r.reloaded_pv and r.predicted_ev == r.reloaded_ev for r in rows)


@pytest.mark.parametrize("name", ["sequence_windows", "standardize", "incident_window", "feature_importance"])
def test_jobs_run(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert df.count() > 0


def test_standardize_law(spark, small_dir):
    f = jobs.feature_frame(spark, small_dir)
    z = jobs.standardize(spark, small_dir)
    fit = z.join(jobs.validation_split(spark, small_dir).where(~F.col("is_validation")), ["site_id", "ts"])
    stats = fit.groupBy("site_id").agg(F.avg("pv_w").alias("m"), F.stddev_pop("pv_w").alias("s")).collect()
    for r in stats:
        assert abs(r.m) < 1e-9 and abs(r.s - 1.0) < 1e-9
    assert z.count() == f.count()
