"""Deferred charging, decisions as known and forecasts of new sites, on small rows made up for the tests."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from gridcast import config
from gridcast.operators import cold_start, deferral, hindsight

DAY = datetime(2025, 1, 1)
QUARTER = timedelta(minutes=15)


def plain_queue(rows, limit):
    """What waits, interval by interval."""
    held, wait, waits, most, asked = 0.0, 0, [], 0.0, 0.0
    for ev, pv in rows:
        asked += max(0, ev) / 4
        held = max(0.0, held + max(0, ev) / 4 - max(0, (pv or 0) + limit) / 4)
        wait = wait + 1 if held > 0.001 else 0
        waits.append(wait)
        most = max(most, held)
    return len(rows), asked / 1000, sum(w > 0 for w in waits), max(waits), most / 1000, held / 1000


def test_charging_that_waits(spark):
    rng = random.Random(3)
    sites = {"mixed": [(rng.choice([0, 0, 2500, 9000.5]), rng.choice([None, -20.0, 1500.0])) for _ in range(300)],
             "never": [(100.0, None)] * 3, "always": [(20000.0, 0.0)] * 5, "negative": [(-5.0, -3000.0), (10.0, None)]}
    rows = [(s, DAY + i * QUARTER, float(ev), pv) for s, values in sites.items() for i, (ev, pv) in enumerate(values)]
    df = spark.createDataFrame(rows, f"site_id string, ts timestamp, {config.DEMAND_COLUMN} double, {config.PV_COLUMN} double")
    limits = (1000, 2500, 5000)
    got = {(r.site_id, r.grid_limit_w): tuple(r)[2:] for r in deferral.deferred_charging(df.repartition(4), limits).collect()}
    assert got == {(s, x): pytest.approx(plain_queue(values, x), abs=1e-6) for s, values in sites.items() for x in limits}
    for s in sites:
        assert all(a >= b for low, high in zip(limits, limits[1:]) for a, b in zip(got[s, low][2:], got[s, high][2:]))


def test_decisions_know_only_what_has_arrived(spark):
    """Rows (minute measured, minute received, pv, charger power, connected)."""
    rows = [(0, 1, 100.0, 7000.0, 1.0), (5, 15, 300.0, 8000.0, 1.0), (10, 50, None, 0.0, 0.0),  # the second arrives just in time
            (16, 40, 900.0, 20000.0, 2.0), (31, 32, None, 9000.0, 1.0)]
    clean = spark.createDataFrame([(i, "s", DAY + timedelta(minutes=a), DAY + timedelta(minutes=b), *v) for i, (a, b, *v) in enumerate(rows)],
                                  "row_id long, site_id string, ts timestamp, received_at timestamp, pv_w double, charger_1_power double, charger_1_connected double")
    forecasts = spark.createDataFrame([("s", DAY + i * QUARTER, 0.0, 9000.0, 0.0, 0.0, 1.0) for i in range(-1, 5)],
                                      "site_id string, ts timestamp, predicted_pv double, predicted_ev double, actual_pv double, actual_ev double, evs_connected double")
    got = hindsight.decisions_as_known(forecasts, hindsight.interval_versions(clean)).orderBy("ts").collect()
    assert [tuple(r)[2:] for r in got] == [
        (None, None, None, None, "throttle", 0),
        (200.0, 7500.0, 1, "throttle", "throttle", 1),
        (200.0, 7500.0, 1, "throttle", "throttle", 1),      # the interval's only row is still on its way
        (900.0, 9000.0, 1, "throttle", "throttle", 0),      # no solar reading: that of the interval before
        (900.0, 9000.0, 1, "throttle", "throttle", 0),
        (900.0, 9000.0, 1, "throttle", "throttle", 0)]


def site_rows(seed=5, own_factor=1.0):
    rng = np.random.default_rng(seed)
    n = 160
    pdf = pd.DataFrame({c: rng.normal(3, 2, n) for c in config.ALL_FEATURES})
    pdf["hour_sin"] = 0.1  # constant everywhere
    pdf[config.TARGET_PV] = 2 * pdf["pv_w"] + rng.normal(0, 1, n)
    pdf[config.TARGET_EV] = 5 - pdf["pv_lag_1"] + rng.normal(0, 1, n)
    pdf["site_id"] = np.repeat(["a", "b", "c", "untrained"], 40)
    pdf["ts"] = [DAY + i * QUARTER for i in range(n)]
    pdf["split"] = np.where((np.arange(n) % 40 < 30) & (pdf["site_id"] != "untrained"), "train", "test")
    pdf.loc[(pdf["site_id"] == "a") & (pdf["split"] == "train"), config.TARGET_PV] *= own_factor
    return pdf


@pytest.mark.parametrize("groups", [1, 2, 256])
def test_new_sites_are_forecast_from_all_others(spark, groups):
    pdf = site_rows()
    got = cold_start.cold_start_forecast(spark.createDataFrame(pdf), groups=groups).toPandas().set_index("ts")
    assert len(got) == (pdf["split"] == "test").sum()
    use = [c for c in cold_start.FEATURES if c != "hour_sin"]
    for site in pdf["site_id"].unique():
        train, test = pdf[(pdf["site_id"] != site) & (pdf["split"] == "train")], pdf[(pdf["site_id"] == site) & (pdf["split"] == "test")]
        mean, std = train[use].mean(), train[use].std(ddof=0)
        x = ((train[use] - mean) / std).to_numpy()
        for t, actual in config.TARGETS.items():
            y = train[actual]
            w = np.linalg.lstsq(np.vstack([x, np.eye(len(use))]), np.append(y - y.mean(), np.zeros(len(use))), rcond=None)[0]
            assert got.loc[test["ts"], f"predicted_{t}"].to_numpy() == pytest.approx(((test[use] - mean) / std).to_numpy() @ w + y.mean())


def test_a_site_never_influences_its_own_model(spark):
    a, b = [cold_start.cold_start_forecast(spark.createDataFrame(site_rows(own_factor=x))).toPandas().set_index(["site_id", "ts"]).sort_index()
            for x in (1.0, 1e9)]
    assert (a.loc["a", "predicted_pv"] == b.loc["a", "predicted_pv"]).all()
    assert (a.loc["b", "predicted_pv"] != b.loc["b", "predicted_pv"]).all()


def test_a_single_site_has_no_forecast(spark):
    pdf = site_rows()
    assert cold_start.cold_start_forecast(spark.createDataFrame(pdf[pdf["site_id"] == "a"])).count() == 0
