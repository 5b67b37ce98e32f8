"""Worked examples on small hand-built rows (all rows here are made up for the tests)."""

import math
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gridcast.operators import control, evaluate, features as feat, profile, timeseries as tsops
from gridcast.sources import requeue, telemetry

RAW_SCHEMA = ("row_id long, site_id string, reading_time string, received_at timestamp, pv_w double, "
              "charger_1_power double, charger_1_connected double, charger_10_power double, gateway_msg string")


def _raw(spark, rows):
    recv = datetime(2024, 1, 2)
    data = [(i, "s1", t, recv, *vals, None) for i, (t, *vals) in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def _sites(spark):
    return spark.createDataFrame([("s1", datetime(2023, 1, 1))], "site_id string, commissioned_at timestamp")


INGEST_ROWS = [
    ("2024-01-01 00:15:00+00:00", 100.0, 2000.0, 1.0, None),
    ("2024-01-01 00:00:00+00:00", None, 1000.0, 1.0, 500.0),
    ("2024-01-01 01:14:59.500+01:00", None, None, None, None),
    ("2024-01-01 00:45:00+00:00", 300.0, None, None, None),
    ("2024-01-01 01:00:00+00:00", None, 4000.0, 1.0, 1000.0),
    ("2024-01-01 01:15:00+00:00", 500.0, 3000.0, 1.0, 0.0),
    ("2024-01-01 01:30:00+00:00", 700.0, 0.0, 0.0, 2000.0),
    ("2024-01-01 01:45:00+00:00", 900.0, 1000.0, 1.0, 0.0),
]


def test_ingest_to_intervals(spark):
    clean = telemetry.clean_telemetry(_raw(spark, INGEST_ROWS), _sites(spark))
    got = {r.ts.strftime("%H:%M"): (r.pv_w, r.total_ev_power_demand, r.total_evs_connected)
           for r in tsops.interval_table(clean).collect()}
    assert got == {
        "00:00": (None, 750.0, 1.0), "00:15": (100.0, 2000.0, 1.0), "00:30": (100.0, 2000.0, 1.0),
        "00:45": (300.0, 0.0, 0.0), "01:00": (300.0, 5000.0, 1.0), "01:15": (500.0, 3000.0, 1.0),
        "01:30": (700.0, 2000.0, 0.0), "01:45": (900.0, 1000.0, 1.0),
    }


def test_copies_are_told_without_a_table_of_all_rows(spark):
    raw = _raw(spark, INGEST_ROWS)
    raw, sites = raw.unionAll(raw.where("row_id < 3")), _sites(spark)
    clean = telemetry.clean_telemetry(raw, sites)
    report = profile.data_quality_report(telemetry.classify(raw.withColumn("solar_radiation", F.lit(1.0)), sites))
    assert sorted(r.row_id for r in clean.collect()) == list(range(8))
    assert [(r.n_raw, r.n_distinct, r.n_resent, r.n_clean, r.n_double_logged) for r in report.collect()] == [(11, 8, 3, 8, 0)]
    for rows in (clean, report):
        keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", rows._jdf.queryExecution().executedPlan().toString())
        assert all(k.startswith("site_id") and "," not in k for k in keys)


def test_feature_rows_and_split(spark):
    clean = telemetry.clean_telemetry(_raw(spark, INGEST_ROWS), _sites(spark))
    rows = feat.build_feature_table(tsops.interval_table(clean)).orderBy("ts").collect()
    assert [r.ts.strftime("%H:%M") for r in rows] == ["01:15", "01:30"]
    a, b = rows
    assert (a.pv_lag_1, a.pv_lag_2, a.pv_lag_4) == (300, 300, 100)
    assert (a.ev_demand_lag_1, a.ev_demand_lag_2, a.ev_demand_lag_4) == (5000, 0, 2000)
    assert (a.connected_lag_1, a.connected_lag_2, a.connected_lag_4) == (1, 0, 1)
    assert (a.pv_roll_mean_1h, a.ev_roll_mean_1h) == (300, 2500)
    assert (a.target_pv_next_15m, a.target_ev_next_15m, a.split) == (700, 2000, "train")
    assert (b.pv_lag_1, b.pv_lag_2, b.pv_lag_4) == (500, 300, 100)
    assert (b.pv_roll_mean_1h, b.ev_roll_mean_1h) == (450, 2500)
    assert (b.target_pv_next_15m, b.target_ev_next_15m, b.split) == (900, 1000, "test")
    assert a.solar_radiation is None


def test_quarantine_reasons(spark):
    rows = [
        (1, "s1", "2024-01-01 00:00:00Z", datetime(2024, 1, 1, 0, 1)),
        (2, "s1", "2024-02-30 10:00:00Z", datetime(2024, 3, 1)),
        (3, "nowhere", "2024-01-01 00:00:00Z", datetime(2024, 1, 1, 0, 1)),
        (4, "s1", "2024-01-01 05:00:00Z", datetime(2024, 1, 1, 0, 1)),
        (5, "s1", "2022-01-01 00:00:00Z", datetime(2024, 1, 1, 0, 1)),
        (6, "s1", "  ", datetime(2024, 1, 1, 0, 1)),
        (6, "s1", "  ", datetime(2024, 1, 1, 0, 1)),
    ]
    raw = spark.createDataFrame(rows, "row_id long, site_id string, reading_time string, received_at timestamp")
    raw = raw.withColumns({"pv_w": F.lit(1.0), "charger_1_power": F.lit(0.0)})
    got = {r.row_id: r.reason for r in telemetry.quarantine(raw, _sites(spark)).collect()}
    assert got == {2: "unparseable", 3: "unknown_site", 4: "after_receipt", 5: "before_commissioning",
                   6: "unparseable"}
    clean = telemetry.clean_telemetry(raw, _sites(spark))
    assert [r.row_id for r in clean.collect()] == [1]


def test_repeated_replay_of_the_quarantine_does_not_read_telemetry(spark, tmp_path):
    raw = spark.createDataFrame([(1, "s1", "2024-01-01 00:00:00Z", datetime(2024, 1, 1, 0, 1)), (2, "s1", "2024-01-02 00:00:00Z", None)],
                                "row_id long, site_id string, reading_time string, received_at timestamp")
    raw = raw.withColumns({"pv_w": F.lit(1.0), "charger_1_power": F.lit(0.0)})
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    telemetry.ingest(raw, _sites(spark).withColumn("commissioned_at", F.lit(datetime(2024, 1, 2))), clean, bad)
    telemetry.quarantine(raw, _sites(spark).limit(0)).write.mode("overwrite").parquet(bad)  # both rows, of which the second is known
    unreadable = raw.withColumn("pv_w", F.raise_error(F.lit("telemetry was read")).cast("double"))
    for n, rows in enumerate([raw, unreadable]):
        requeue.replay_quarantine(spark, rows, _sites(spark), clean, bad, str(tmp_path / f"remaining{n}"))
        assert sorted(r.row_id for r in spark.read.parquet(clean).collect()) == [1, 2]


def _forecasts(spark, preds, actual, connected):
    t0 = datetime(2024, 1, 1)
    data = [("s1", t0 + timedelta(minutes=15 * i), "m", 0, float(p[0]), float(p[1]), float(a[0]), float(a[1]),
             float(c))
            for i, (p, a, c) in enumerate(zip(preds, actual, connected))]
    return spark.createDataFrame(data, "site_id string, ts timestamp, model string, seed int, predicted_pv double, "
                                       "predicted_ev double, actual_pv double, actual_ev double, "
                                       "evs_connected double")


A = [(500, 1500), (500, 3500), (0, 2000), (0, 1600), (-100, 1000), (2000, 1000)]
B = [(500, 1000), (500, 3000), (0, 2000), (0, 900), (0, 1500), (0, 4000)]
ACTUAL = [(500, 1500), (500, 3000), (0, 2000), (0, 1000), (0, 1200), (0, 4000)]
CONNECTED = [2, 2, 0.5, 2.5, 1, 1]


def test_decisions_at_strict_limit(spark):
    fa = _forecasts(spark, A, ACTUAL, CONNECTED)
    d = control.control_decisions(fa, [1000.0]).orderBy("ts").collect()
    assert [r.status for r in d] == ["stable", "throttle", "inspect", "throttle", "throttle", "stable"]
    assert [r.reduction_per_ev_w for r in d] == [None, 1000.0, None, 300.0, 100.0, None]
    ev = control.throttle_events(fa, [1000.0]).orderBy("ts").collect()
    assert [r.genuine_risk for r in ev] == [True, False, True]
    s = control.control_summary(fa, 1000.0).collect()[0]
    assert s.throttle_rate == 0.5 and s.max_reduction_per_ev_w == 1000.0
    assert math.isclose(s.mean_reduction_per_ev_w, 1400 / 3)
    assert s.n_stable + s.n_throttle + s.n_inspect == s.n_intervals


def test_agreement_and_incident_window(spark):
    fa, fb = _forecasts(spark, A, ACTUAL, CONNECTED), _forecasts(spark, B, ACTUAL, CONNECTED)
    g = control.decision_agreement(fa, fb, 1000.0).collect()[0]
    assert (g.n_throttle_both, g.n_throttle_only_a, g.n_throttle_only_b) == (2, 1, 1)
    assert math.isclose(g.agreement_rate, 2 / 3) and math.isclose(g.cohens_kappa, 1 / 3)
    assert g.agreement_rate_when_either_throttles == 0.5
    w = control.incident_window(fa, 1000.0, 4).collect()[0]
    t0 = datetime(2024, 1, 1)
    assert (w.window_start, w.window_last, w.n_intervals, w.has_event) == (
        t0, t0 + timedelta(minutes=45), 4, True)
    high = control.decision_agreement(fa, fb, 12000.0).collect()[0]
    assert high.cohens_kappa is None and high.agreement_rate_when_either_throttles is None
    s = control.control_summary(fa, 12000.0).collect()[0]
    assert (s.n_throttle, s.mean_reduction_per_ev_w, s.max_reduction_per_ev_w) == (0, 0.0, 0.0)
    w = control.incident_window(fa, 12000.0, 4).collect()[0]
    assert (w.window_start, w.window_last, w.has_event) == (
        t0 + timedelta(minutes=15), t0 + timedelta(minutes=60), False)


def test_counter_reset_usage(spark):
    t0 = datetime(2024, 1, 1)
    energy = [100.0, None, 600.0, 50.0, 250.0, 250.0]
    flags = [1.0, None, 0.0, 1.0, 1.0, None]
    minutes = [0, 10, 20, 40, 70, 100]
    meters = spark.createDataFrame(
        [("s1", 1, t0 + timedelta(minutes=m), i, e, c) for i, (m, e, c) in enumerate(zip(minutes, energy, flags))],
        "site_id string, charger_id int, ts timestamp, row_id long, energy_wh double, charging double")
    for seg in (15, 60, 24 * 60):
        u = profile.meter_usage(meters, segment_minutes=seg).collect()[0]
        assert math.isclose(u.total_energy_delivered_kwh, 0.7) and u.pct_time_charging == 75.0


def test_charger_without_meter_readings_gets_zeros(spark):
    rows = [("2024-01-01 00:00:00Z", 1.0, 100.0, 1.0, 50.0)]
    clean = telemetry.clean_telemetry(_raw(spark, rows), _sites(spark))
    clean = clean.withColumns({"charger_1_energy": F.lit(None).cast("double"),
                               "charger_1_charging": F.lit(None).cast("double"),
                               "charger_10_connected": F.lit(None).cast("double"),
                               "charger_10_energy": F.lit(None).cast("double"),
                               "charger_10_charging": F.lit(None).cast("double")})
    got = {r.charger_id: (r.total_energy_delivered_kwh, r.pct_time_charging)
           for r in profile.charger_utilization(clean).collect()}
    assert got == {1: (0.0, 0.0), 10: (0.0, 0.0)}


def test_errors_across_seeds(spark):
    t0 = datetime(2024, 1, 1)
    data = []
    for seed, preds in ((42, (0, 13, 16)), (43, (1, 11, 21))):
        for i, (y, p) in enumerate(zip((0, 10, 20), preds)):
            data.append(("s1", t0 + timedelta(minutes=15 * i), "gbt", seed, 0.0, float(p), 0.0, float(y), 1.0))
    fc = spark.createDataFrame(data, "site_id string, ts timestamp, model string, seed int, predicted_pv double, "
                                     "predicted_ev double, actual_pv double, actual_ev double, evs_connected double")
    per = {r.seed: r for r in evaluate.seed_metrics(fc).where("target = 'ev'").collect()}
    assert math.isclose(per[42].mae, 7 / 3) and math.isclose(per[42].rmse, 2.886751, rel_tol=1e-6)
    assert per[43].mae == 1 and per[43].rmse == 1
    s = evaluate.seed_stability(fc).where("target = 'ev'").collect()[0]
    assert math.isclose(s.mae, 5 / 3) and math.isclose(s.mae_std, 0.942809, rel_tol=1e-6) and s.n_seeds == 2


def test_block_bootstrap_small_series(spark):
    t0 = datetime(2024, 1, 1)
    x = [1.0, 2.0, 3.0, 4.0, 5.0]
    rows_a = [("s1", t0 + timedelta(minutes=15 * i), "a", 0, v, v, 0.0, 0.0, 1.0) for i, v in enumerate(x)]
    rows_b = [("s1", t0 + timedelta(minutes=15 * i), "b", 0, 0.0, 0.0, 0.0, 0.0, 1.0) for i in range(len(x))]
    schema = ("site_id string, ts timestamp, model string, seed int, predicted_pv double, predicted_ev double, "
              "actual_pv double, actual_ev double, evs_connected double")
    a, b = spark.createDataFrame(rows_a, schema), spark.createDataFrame(rows_b, schema)
    out = {r.target: r for r in evaluate.block_bootstrap(a, b, block=2, resamples=1000, seed=42).collect()}
    assert out["pv"].point_estimate_w == 3.0
    assert math.isclose(out["pv"].ci_lower_w, 1.6) and math.isclose(out["pv"].ci_upper_w, 4.2)
    assert out["pv"].significant is True
    short = {r.target: r for r in evaluate.block_bootstrap(a, b, block=96, resamples=100).collect()}
    assert short["ev"].ci_lower_w is None and short["ev"].significant is None


def _daily_forecasts(spark, peaks):
    t0 = datetime(2024, 1, 1)
    data = [("s1", t0 + timedelta(minutes=15 * i), "persistence", 0, 0.0, 0.0, 0.0, float(peaks[i // 96]), 1.0)
            for i in range(96 * len(peaks))]
    return spark.createDataFrame(data, "site_id string, ts timestamp, model string, seed int, predicted_pv double, "
                                       "predicted_ev double, actual_pv double, actual_ev double, "
                                       "evs_connected double")


def test_representative_window(spark):
    fc = _daily_forecasts(spark, [1, 2, 9, 3, 8])
    w = evaluate.representative_window(fc, 2).collect()[0]
    assert (w.window_start, w.window_end, w.n_intervals) == (datetime(2024, 1, 1), datetime(2024, 1, 3), 192)
    w = evaluate.representative_window(fc, 14).collect()[0]
    assert (w.window_start, w.window_end, w.n_intervals, w.window_days) == (
        datetime(2024, 1, 1), datetime(2024, 1, 5, 23, 45), 479, 5)
    e = evaluate.window_errors(fc, 14).collect()[0]
    assert (e.window_end, e.window_days, e.n_intervals, e.ev_peak_actual_w) == (datetime(2024, 1, 4, 23, 45), 14, 479, 9.0)


def test_sequences_and_validation(spark):
    t0 = datetime(2024, 1, 1)
    cols = ["solar_radiation", "temperature", "humidity", "wind_speed", "pv_w", "total_ev_power_demand",
            "total_evs_connected", "hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos",
            "target_pv_next_15m", "target_ev_next_15m"]
    data = [("s1", t0 + timedelta(minutes=15 * i), "train", *[float(i + 1)] * len(cols)) for i in range(10)]
    f = spark.createDataFrame(data, "site_id string, ts timestamp, split string, "
                              + ", ".join(f"{c} double" for c in cols))
    seqs = feat.sequence_windows(f).orderBy("ts").collect()
    assert len(seqs) == 3
    assert [step[4] for step in seqs[0].seq] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    assert seqs[-1].target_pv == 10.0
    flags = feat.validation_flags(f).orderBy("ts").collect()
    assert [r.is_validation for r in flags] == [False] * 9 + [True]
