"""Charging sessions, backtests and supplied models on small rows made up for the tests."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast import config
from gridcast.operators import backtest, models, sequences, sessions

DAY = datetime(2025, 1, 1)
CLEAN = ("row_id long, site_id string, ts timestamp, charger_2_power double, charger_2_connected double, charger_2_energy double, "
         "charger_2_charging double")


def plain_sessions(rows):
    """Sessions of one charger, reading by reading."""
    found, open_rows = [], None
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        state = row[4]
        if open_rows is None and state is not None and state > 0:
            open_rows = []
        if open_rows is not None:
            if state is not None and state <= 0:
                found.append((open_rows, True))
                open_rows = None
            else:
                open_rows.append(row)
    found += [(open_rows, False)] if open_rows else []
    out = []
    for part, ended in found:
        last = max(k for k, r in enumerate(part) if r[4])
        part = part[:last + 1]
        energy = [r[5] for r in part if r[5] is not None]
        power, charging = [r[3] for r in part if r[3] is not None], [r[6] for r in part if r[6] is not None]
        out.append((part[0][0], part[0][2], part[-1][2], sum(1 for r in part if r[4]), ended, round(sum(max(0, b - a) for a, b in zip(energy, energy[1:])) / 1000, 9),
                    max(power, default=None), round(sum(charging) / len(charging), 9) if charging else None))
    return sorted(out)


def test_no_reading_looks_through_all_later_ones(spark):
    """Such a frame takes time with the square of a charger's readings."""
    found = sessions.charging_sessions(spark.createDataFrame([], CLEAN))
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()


@pytest.mark.parametrize("seed", range(3))
def test_sessions_across_segments(spark, seed):
    rng = random.Random(seed)
    rows, ts, state, meter = [], DAY, 0.0, 1000.0
    for i in range(400):
        ts += timedelta(minutes=rng.choice([0, 1, 20, 90, 600]))  # silences of up to ten hours, several midnights
        state = rng.choice([state, state, state, 1.0 - state])
        meter = meter + rng.random() * 100 if rng.random() < 0.95 else 0.0
        rows.append((i, "s", ts, rng.choice([None, rng.random() * 7000]), rng.choice([None, state, state]),
                     rng.choice([None, meter]), rng.choice([None, 0.0, 1.0])))
    df = spark.createDataFrame(rows, CLEAN)
    for minutes in (30, 360, 10 ** 6):
        got = sessions.charging_sessions(df, segment_minutes=minutes).drop("site_id", "charger_id").collect()
        got = sorted((*r[:5], round(r[5], 9), r[6], None if r[7] is None else round(r[7], 9)) for r in got)
        assert got == plain_sessions(rows)


def weekly_features(spark, later_factor=1.0):
    """Three weeks and a day of one site, from a Wednesday on; humidity is missing and one feature constant for two weeks."""
    rng = np.random.default_rng(1)
    n = 22 * 12
    pdf = pd.DataFrame({c: rng.normal(5, 2, n) for c in config.ALL_FEATURES})
    pdf["humidity"] = np.nan
    pdf["total_evs_connected"] = np.where(np.arange(n) < 14 * 12, 1.0 / 3, pdf["total_evs_connected"])
    pdf[config.TARGET_PV] = pdf["pv_w"] * 2 + pdf["hour_sin"] + rng.normal(0, 0.1, n)
    pdf[config.TARGET_EV] = 3 - pdf["pv_lag_1"] + rng.normal(0, 0.1, n)
    pdf["ts"] = pd.date_range(DAY, periods=n, freq="2h")
    pdf.loc[pdf["ts"] >= "2025-01-20", "pv_w"] *= later_factor
    df = spark.createDataFrame(pdf).withColumns({"site_id": F.lit("s"), "split": F.lit("train")})
    return df.withColumn("humidity", F.when(~F.isnan("humidity"), F.col("humidity")))


def backtested(features):
    rows = backtest.walk_forward_backtest(features).collect()
    return {(str(r.week_start), r.model, r.target): (r.n_train, r.n_test, r.mae, r.rmse) for r in rows}


def test_backtest_equals_fitting_every_week_anew(spark):
    features = weekly_features(spark).persist()
    got = backtested(features)
    assert sorted({k[0] for k in got}) == ["2025-01-06", "2025-01-13", "2025-01-20"]
    for week in sorted({k[0] for k in got}):
        week_rows = features.where((F.col("ts") >= week) & (F.col("ts") < F.date_add(F.lit(week), 7)))
        model = models.ridge_fit(features.where(F.col("ts") < week))
        p = models.ridge_predict(week_rows, model).toPandas()
        for target, actual in config.TARGETS.items():
            for name, forecast in (("ridge", f"predicted_{target}"), ("persistence", models.CURRENT[target])):
                error = p[forecast] - p[actual]
                want = (features.where(F.col("ts") < week).count(), len(p), error.abs().mean(), (error ** 2).mean() ** 0.5)
                assert got[week, name, target] == pytest.approx(want, rel=1e-8)


def test_later_weeks_never_change_a_fold(spark):
    a, b = backtested(weekly_features(spark)), backtested(weekly_features(spark, 100.0))
    early = [k for k in a if k[0] < "2025-01-20"]
    assert early and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in early)
    assert a["2025-01-20", "ridge", "pv"] != b["2025-01-20", "ridge", "pv"]


def test_supplied_models_get_scaled_windows(spark):
    """Sites 'a' (23 windows, one channel constant, one missing) and 'b' (one training window only, which is held back)."""
    rng = np.random.default_rng(2)
    rows, want = [], {}
    for site, n_train in (("a", 20), ("b", 1)):
        seqs = rng.normal(3, 2, (n_train + 3, 4, 3))
        seqs[:, :, 1] = 7.0
        target = rng.normal(100, 10, (n_train + 3, 2))
        for i, (s, t) in enumerate(zip(seqs, target)):
            values = [[float(x), 7.0, None] for x in s[:, 0]]
            rows.append((site, "train" if i < n_train else "test", DAY + timedelta(hours=i), values, float(t[0]), float(t[1])))
        if site == "a":
            fit, fit_t = seqs[:18, :, 0], target[:18]
            for i in range(n_train, n_train + 3):
                z = (seqs[i, :, 0] - fit.mean()) / fit.std()
                want[DAY + timedelta(hours=i)] = (z.sum() * fit_t[:, 0].std() + fit_t[:, 0].mean(), z[-1] * fit_t[:, 1].std() + fit_t[:, 1].mean())
    windows = spark.createDataFrame(rows, "site_id string, split string, ts timestamp, seq array<array<double>>, target_pv double, target_ev double")
    supplied = {"pv": lambda w: w.sum(axis=(1, 2)), "ev": lambda w: w[:, -1, 0]}
    got = sequences.score_sequences(windows, supplied, ("x", "constant", "missing"), 4).collect()
    assert {r.site_id for r in got} == {"a"}
    assert {r.ts: (r.predicted_pv, r.predicted_ev) for r in got} == {k: pytest.approx(v) for k, v in want.items()}
