"""Reference SQL of the jobs, for DuckDB over views ``telemetry_raw``,
``sites`` and ``chargers``.

The shared steps (clean telemetry, interval table, feature table, persistence
decisions) are CTE fragments in ``sql/``; each job adds a final SELECT. The
statements state what each job returns in plain SQL and are used by the
tests to check the Spark jobs row by row.
"""

from __future__ import annotations

from pathlib import Path

from gridcast import config

SQL_DIR = Path(__file__).with_name("sql")

SIGNAL_COLUMNS = list(config.SITE_SIGNALS) + config.charger_columns(config.DEFAULT_CHARGER_IDS)


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def _limits(values) -> str:
    return "[" + ", ".join(f"{float(v)}" for v in values) + "]"


def _ctes(*names: str, limits=(config.DEFAULT_GRID_LIMIT_W, config.STRICT_GRID_LIMIT_W)) -> str:
    signals = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SIGNAL_COLUMNS)
    demand = " + ".join(f"coalesce(charger_{i}_power, 0)" for i in config.DEFAULT_CHARGER_IDS)
    connected = " + ".join(f"coalesce(charger_{i}_connected, 0)" for i in config.DEFAULT_CHARGER_IDS)
    parts = []
    for n in names:
        frag = _fragment(n)
        frag = (frag.replace("{signals}", signals).replace("{demand}", demand)
                .replace("{connected}", connected).replace("{limits}", _limits(limits)))
        parts.append(frag)
    return "WITH " + ",\n".join(parts) + "\n"


CLEAN = ("clean_telemetry",)
INTERVALS = CLEAN + ("interval_table",)
FEATURES = INTERVALS + ("feature_table",)
CONTROL = FEATURES + ("control",)

CLEAN_COLUMNS = ("row_id, site_id, ts, received_at, " + ", ".join(SIGNAL_COLUMNS) + ", gateway_msg, date")

FORECAST_COLUMNS = ("site_id, ts, model, seed, predicted_pv, predicted_ev, actual_pv, actual_ev, "
                    "evs_connected")

STATUS_SUMMARY = """
  count(*) AS n_intervals, count(*) FILTER (WHERE status = 'stable') AS n_stable,
  count(*) FILTER (WHERE status = 'throttle') AS n_throttle,
  count(*) FILTER (WHERE status = 'inspect') AS n_inspect,
  count(*) FILTER (WHERE status = 'throttle') / count(*) AS throttle_rate,
  coalesce(avg(reduction_per_ev_w), 0.0) AS mean_reduction_per_ev_w,
  coalesce(max(reduction_per_ev_w), 0.0) AS max_reduction_per_ev_w"""

PER_ROW_CHARGER_SIGNAL = " OR ".join(
    f"charger_{{i}}_{s} IS NOT NULL" for s in config.CHARGER_SIGNALS)


def _reporting_ids() -> str:
    ids = ", ".join(
        f"CASE WHEN bool_or(charger_{i}_power IS NOT NULL OR charger_{i}_connected IS NOT NULL) THEN {i} END"
        for i in config.DEFAULT_CHARGER_IDS)
    return f"list_filter([{ids}], lambda x: x IS NOT NULL)"


def _meters() -> str:
    parts = [f"SELECT site_id, {i} AS charger_id, ts, row_id, charger_{i}_energy AS energy_wh, "
             f"charger_{i}_charging AS charging FROM clean_telemetry "
             f"WHERE charger_{i}_energy IS NOT NULL OR charger_{i}_charging IS NOT NULL"
             for i in config.DEFAULT_CHARGER_IDS]
    return "\nUNION ALL\n".join(parts)


def _usage() -> str:
    return f""", meters AS ({_meters()}),
steps AS (
  SELECT site_id, charger_id,
    energy_wh - lag(energy_wh) OVER (PARTITION BY site_id, charger_id ORDER BY ts, row_id) AS d
  FROM meters WHERE energy_wh IS NOT NULL
),
usage AS (
  SELECT site_id, charger_id,
    coalesce(sum(d) FILTER (WHERE d > 0), 0.0) / 1000.0 AS total_energy_delivered_kwh
  FROM steps GROUP BY ALL
),
charging AS (
  SELECT site_id, charger_id, coalesce(100.0 * avg(charging), 0.0) AS pct_time_charging
  FROM meters GROUP BY ALL
)
"""


QUERIES: dict[str, str] = {}

QUERIES["normalize_timestamps"] = _ctes(*CLEAN) + """
SELECT row_id, reading_time, _ts AS ts, _ts IS NOT NULL AS parsed FROM raw_timed
QUALIFY row_number() OVER (PARTITION BY row_id) = 1
"""

QUERIES["ingest_telemetry"] = _ctes(*CLEAN) + f"SELECT {CLEAN_COLUMNS} FROM clean_telemetry\n"

QUERIES["quarantine_bad_rows"] = _ctes(*CLEAN) + "SELECT * FROM quarantine\n"

QUERIES["site_totals"] = _ctes(*INTERVALS) + """
SELECT row_id, site_id, ts, total_ev_power_demand, total_evs_connected FROM row_totals
"""

QUERIES["resample"] = _ctes(*INTERVALS) + "SELECT * FROM resampled\n"

QUERIES["build_interval_table"] = _ctes(*INTERVALS) + "SELECT * FROM intervals\n"

QUERIES["gap_fill"] = _ctes(*INTERVALS) + "SELECT * FROM gap_filled\n"

QUERIES["cyclical_time"] = _ctes(*FEATURES) + """
SELECT site_id, ts, hour_sin, hour_cos, day_of_week_sin, day_of_week_cos FROM feature_rows
"""

QUERIES["lag_features"] = _ctes(*FEATURES) + """
SELECT site_id, ts, pv_lag_1, pv_lag_2, pv_lag_4, ev_demand_lag_1, ev_demand_lag_2, ev_demand_lag_4,
  connected_lag_1, connected_lag_2, connected_lag_4 FROM feature_rows
"""

QUERIES["rolling_mean"] = _ctes(*FEATURES) + """
SELECT site_id, ts, pv_roll_mean_1h, ev_roll_mean_1h FROM feature_rows
"""

QUERIES["next_interval_targets"] = _ctes(*FEATURES) + """
SELECT site_id, ts, target_pv_next_15m, target_ev_next_15m FROM feature_rows
"""

QUERIES["build_feature_table"] = _ctes(*FEATURES) + "SELECT * FROM feature_table\n"

QUERIES["chronological_split"] = _ctes(*FEATURES) + """
SELECT site_id, ts, position, CASE WHEN position <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM positioned
"""

QUERIES["common_cutoff_split"] = _ctes(*FEATURES) + """
SELECT site_id, ts, CASE WHEN ts < TIMESTAMP '2025-04-07 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM feature_table
"""

QUERIES["validation_split"] = _ctes(*FEATURES) + """
SELECT site_id, ts,
  row_number() OVER (PARTITION BY site_id ORDER BY ts DESC)
    <= greatest(1, floor(0.1 * count(*) OVER (PARTITION BY site_id))) AS is_validation
FROM feature_table WHERE split = 'train'
"""

QUERIES["persistence_forecast"] = _ctes(*CONTROL) + f"SELECT {FORECAST_COLUMNS} FROM persistence\n"

QUERIES["control_decisions"] = _ctes(*CONTROL) + """
SELECT site_id, ts, grid_limit_w, predicted_pv, predicted_ev, actual_pv, actual_ev,
  vehicles AS evs_connected, status, deficit_w, reduction_per_ev_w FROM decisions
"""

QUERIES["control_summary"] = _ctes(*CONTROL, limits=(config.DEFAULT_GRID_LIMIT_W,)) + f"""
SELECT site_id, grid_limit_w, {STATUS_SUMMARY} FROM decisions GROUP BY site_id, grid_limit_w
"""

QUERIES["grid_limit_sweep"] = _ctes(*CONTROL, limits=config.SWEEP_GRID_LIMITS_W) + f"""
SELECT site_id, grid_limit_w, {STATUS_SUMMARY} FROM decisions GROUP BY site_id, grid_limit_w
"""

QUERIES["throttle_risk_report"] = QUERIES["grid_limit_sweep"]

QUERIES["throttle_events"] = _ctes(*CONTROL) + """
SELECT site_id, grid_limit_w, ts, vehicles AS evs_connected, predicted_pv AS predicted_pv_w,
  predicted_ev AS predicted_ev_w, actual_pv AS actual_pv_w, actual_ev AS actual_ev_w, deficit_w,
  reduction_per_ev_w, actual_deficit_w, actual_deficit_w > 0 AS genuine_risk
FROM decisions WHERE status = 'throttle'
"""

QUERIES["event_summary"] = _ctes(*CONTROL) + """
SELECT site_id, grid_limit_w, count(*) FILTER (WHERE status = 'throttle') AS n_events,
  count(*) FILTER (WHERE status = 'throttle' AND actual_deficit_w > 0) AS n_genuine_risk,
  coalesce(avg(reduction_per_ev_w) FILTER (WHERE status = 'throttle'), 0.0) AS mean_reduction_per_ev_w
FROM decisions GROUP BY site_id, grid_limit_w
"""

QUERIES["decision_agreement"] = _ctes(*CONTROL, limits=(config.DEFAULT_GRID_LIMIT_W,)) + """
, flags AS (
  SELECT site_id, status = 'throttle' AS a,
    actual_deficit_w > 0 AND round_even(evs_connected, 0) > 0 AS b
  FROM decisions
),
counts AS (
  SELECT site_id, count(*) AS n, count(*) FILTER (WHERE a AND b) AS both_,
    count(*) FILTER (WHERE a AND NOT b) AS only_a, count(*) FILTER (WHERE b AND NOT a) AS only_b
  FROM flags GROUP BY site_id
),
rates AS (
  SELECT *, (both_ + only_a) / n AS ra, (both_ + only_b) / n AS rb, (n - only_a - only_b) / n AS agree
  FROM counts
)
SELECT site_id, n AS n_intervals, only_a + only_b AS n_disagreements, both_ AS n_throttle_both,
  only_a AS n_throttle_only_a, only_b AS n_throttle_only_b,
  both_ + only_a + only_b AS n_intervals_either_throttles, agree AS agreement_rate,
  CASE WHEN 1 - (ra * rb + (1 - ra) * (1 - rb)) <> 0
       THEN (agree - (ra * rb + (1 - ra) * (1 - rb))) / (1 - (ra * rb + (1 - ra) * (1 - rb))) END AS cohens_kappa,
  CASE WHEN both_ + only_a + only_b > 0 THEN both_ / (both_ + only_a + only_b) END
    AS agreement_rate_when_either_throttles
FROM rates
"""

QUERIES["incident_window"] = _ctes(*CONTROL, limits=(config.STRICT_GRID_LIMIT_W,)) + """
, pos AS (
  SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS p,
    status = 'throttle' AND actual_deficit_w > 0 AS genuine, actual_deficit_w FROM decisions
),
centre AS (
  SELECT site_id, count(*) AS n,
    coalesce(arg_max(p, (actual_deficit_w, -p)) FILTER (WHERE genuine), n // 2) AS c,
    bool_or(genuine) AS has_event
  FROM pos GROUP BY site_id
),
bounds AS (
  SELECT site_id, c, has_event, least(n, greatest(0, c - 12) + 24) AS e FROM centre
),
bounds2 AS (SELECT *, greatest(0, e - 24) AS s FROM bounds)
SELECT b.site_id, max(p.ts) FILTER (WHERE p.p = b.s) AS window_start,
  max(p.ts) FILTER (WHERE p.p = b.e - 1) AS window_last,
  max(p.ts) FILTER (WHERE p.p = b.c) AS centre_ts, any_value(b.e - b.s) AS n_intervals,
  any_value(b.has_event) AS has_event
FROM bounds2 b JOIN pos p ON p.site_id = b.site_id GROUP BY b.site_id
"""

QUERIES["hourly_errors"] = _ctes(*CONTROL) + """
SELECT site_id, CAST(floor(hour(ts) / 6) * 6 AS INTEGER) AS hour_bucket,
  printf('%02d-%02d', CAST(floor(hour(ts) / 6) * 6 AS INTEGER), (CAST(floor(hour(ts) / 6) * 6 AS INTEGER) + 6) % 24)
    AS hour_range,
  avg(abs(predicted_pv - actual_pv)) AS pv_mae, avg(abs(predicted_ev - actual_ev)) AS ev_mae, count(*) AS n
FROM persistence GROUP BY ALL
"""

QUERIES["daily_peak_demand"] = _ctes(*CONTROL) + """
SELECT site_id, CAST(ts AS DATE) AS day, max(actual_ev) AS peak_ev_w, count(*) AS n
FROM persistence GROUP BY ALL
"""

_WINDOW = _ctes(*CONTROL) + """
, daily AS (
  SELECT site_id, CAST(ts AS DATE) AS day, max(actual_ev) AS peak FROM persistence GROUP BY ALL
),
rolled AS (
  SELECT *, max(peak) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rp,
    row_number() OVER (PARTITION BY site_id ORDER BY day) AS k,
    greatest(1, least(14, count(*) OVER (PARTITION BY site_id))) AS d,
    median(peak) OVER (PARTITION BY site_id) AS med
  FROM daily
),
best AS (
  SELECT site_id, arg_min(day, (abs(rp - med), day)) AS end_day, any_value(d) AS d
  FROM rolled WHERE k >= d GROUP BY site_id
),
span AS (SELECT site_id, min(ts) AS first_ts, max(ts) AS last_ts FROM persistence GROUP BY site_id),
win AS (
  SELECT b.site_id, b.end_day, b.d,
    least(s.last_ts, CAST(b.end_day AS TIMESTAMP) + INTERVAL 1 DAY) AS window_end, s.first_ts
  FROM best b JOIN span s USING (site_id)
),
win2 AS (SELECT *, greatest(first_ts, window_end - to_days(CAST(d AS INTEGER))) AS window_start FROM win)
"""

QUERIES["representative_window"] = _WINDOW + """
SELECT w.site_id, w.window_start, w.window_end, CAST(w.d AS INTEGER) AS window_days,
  count(p.ts) AS n_intervals
FROM win2 w LEFT JOIN persistence p ON p.site_id = w.site_id AND p.ts >= w.window_start AND p.ts < w.window_end
GROUP BY ALL
"""

QUERIES["window_errors"] = _WINDOW + """
SELECT w.site_id, w.window_start, w.window_end - INTERVAL 1 DAY AS window_end, 14 AS window_days,
  count(*) FILTER (WHERE p.ts >= w.window_start AND p.ts < w.window_end) AS n_intervals,
  avg(abs(p.predicted_pv - p.actual_pv)) FILTER (WHERE p.ts >= w.window_start AND p.ts < w.window_end) AS pv_mae,
  0.0 AS pv_mae_std,
  avg(abs(p.predicted_ev - p.actual_ev)) FILTER (WHERE p.ts >= w.window_start AND p.ts < w.window_end) AS ev_mae,
  0.0 AS ev_mae_std,
  max(p.actual_pv) FILTER (WHERE p.ts >= w.window_start AND p.ts < w.window_end) AS pv_peak_actual_w,
  max(p.actual_ev) FILTER (WHERE p.ts >= w.window_start AND p.ts < w.window_end) AS ev_peak_actual_w,
  max(p.actual_pv) AS pv_peak_actual_horizon_w, max(p.actual_ev) AS ev_peak_actual_horizon_w
FROM win2 w JOIN persistence p ON p.site_id = w.site_id
GROUP BY w.site_id, w.window_start, w.window_end
"""

QUERIES["discover_chargers"] = _ctes(*CLEAN) + f"""
SELECT site_id, CAST({_reporting_ids()} AS INTEGER[]) AS charger_ids,
  CAST(len({_reporting_ids()}) AS INTEGER) AS n_chargers
FROM clean_telemetry GROUP BY site_id
"""

QUERIES["telemetry_coverage"] = _ctes(*CLEAN) + f"""
SELECT site_id, CAST(len({_reporting_ids()}) AS INTEGER) AS n_chargers, count(*) AS n_rows,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_telemetry GROUP BY site_id
"""

QUERIES["read_charger_meters"] = _ctes(*CLEAN) + _meters() + "\n"

QUERIES["latest_rows"] = _ctes(*CLEAN) + f"""
SELECT * FROM (
  SELECT {CLEAN_COLUMNS},
    CAST(row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, row_id DESC) AS INTEGER) AS rank
  FROM clean_telemetry) WHERE rank <= 1000
"""

QUERIES["time_slice"] = _ctes(*CLEAN) + f"""
SELECT {CLEAN_COLUMNS} FROM clean_telemetry
WHERE ts >= TIMESTAMP '2025-02-01 00:00:00' AND ts < TIMESTAMP '2025-03-01 00:00:00'
"""

QUERIES["data_quality_report"] = _ctes(*CLEAN) + """
, per_id AS (
  SELECT site_id, row_id, count(*) AS copies, any_value(reason) AS reason, any_value(_ts) AS ts,
    any_value(CASE WHEN isnan(pv_w) THEN NULL ELSE pv_w END) AS pv,
    any_value(CASE WHEN isnan(solar_radiation) THEN NULL ELSE solar_radiation END) AS rad
  FROM raw_classified GROUP BY site_id, row_id
)
SELECT site_id, sum(copies) AS n_raw, count(*) AS n_distinct, sum(copies) - count(*) AS n_resent,
  count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined,
  count(*) FILTER (WHERE reason IS NULL) AS n_clean,
  count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT ts) FILTER (WHERE reason IS NULL) AS n_double_logged,
  CASE WHEN count(*) FILTER (WHERE reason IS NULL) > 0 THEN
    count(*) FILTER (WHERE reason IS NULL AND pv IS NULL) / count(*) FILTER (WHERE reason IS NULL) END AS pv_null_share,
  CASE WHEN count(*) FILTER (WHERE reason IS NULL) > 0 THEN
    count(*) FILTER (WHERE reason IS NULL AND rad IS NULL) / count(*) FILTER (WHERE reason IS NULL) END
    AS radiation_null_share
FROM per_id GROUP BY site_id
"""

QUERIES["late_arrival_profile"] = _ctes(*CLEAN) + """
, delays AS (
  SELECT site_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS d FROM clean_telemetry
),
classed AS (
  SELECT site_id, d, CASE WHEN d >= 86400 THEN 'over_1d' WHEN d >= 21600 THEN '6h_1d'
    WHEN d >= 3600 THEN '1h_6h' WHEN d >= 900 THEN '15m_1h' WHEN d >= 60 THEN '1m_15m'
    WHEN d >= 0 THEN 'under_1m' END AS delay_class FROM delays
)
SELECT site_id, delay_class, count(*) AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share, max(d) AS max_delay_s
FROM classed GROUP BY site_id, delay_class
"""

QUERIES["stream_lateness_audit"] = _ctes(*INTERVALS) + """
, late AS (
  SELECT site_id, (epoch_us(received_at) - epoch_us(bucket) - 1500000000) / 1e6 AS l FROM row_totals
)
SELECT site_id, count(*) AS n_rows, count(*) FILTER (WHERE l > 0) AS n_late,
  count(*) FILTER (WHERE l > 0) / count(*) AS late_share,
  coalesce(max(l) FILTER (WHERE l > 0), 0.0) AS max_lateness_s
FROM late GROUP BY site_id
"""

_REPORTING = "\nUNION ALL\n".join(
    f"SELECT site_id, {i} AS charger_id, ts FROM clean_telemetry WHERE "
    + PER_ROW_CHARGER_SIGNAL.replace("{i}", str(i)) for i in config.DEFAULT_CHARGER_IDS)

QUERIES["register_reconciliation"] = _ctes(*CLEAN) + f"""
, rep AS (
  SELECT site_id, charger_id, count(*) AS n_rows, min(ts) AS first_report, max(ts) AS last_report
  FROM ({_REPORTING}) GROUP BY ALL
),
reg AS (
  SELECT site_id, charger_id, min(make_timestamp(epoch_us(installed_at))) AS installed_at
  FROM chargers GROUP BY ALL
),
lst AS (SELECT DISTINCT site_id, unnest(charger_ids) AS charger_id FROM sites),
keys AS (
  SELECT site_id, charger_id FROM rep UNION SELECT site_id, charger_id FROM reg
  UNION SELECT site_id, charger_id FROM lst
)
SELECT k.site_id, CAST(k.charger_id AS INTEGER) AS charger_id, reg.site_id IS NOT NULL AS in_register,
  lst.site_id IS NOT NULL AS in_site_list, rep.site_id IS NOT NULL AS reporting,
  coalesce(rep.n_rows, 0) AS n_rows, rep.first_report, rep.last_report, reg.installed_at,
  CASE WHEN rep.first_report IS NOT NULL AND reg.installed_at IS NOT NULL
       THEN rep.first_report < reg.installed_at END AS reports_before_install
FROM keys k
LEFT JOIN rep ON rep.site_id = k.site_id AND rep.charger_id = k.charger_id
LEFT JOIN reg ON reg.site_id = k.site_id AND reg.charger_id = k.charger_id
LEFT JOIN lst ON lst.site_id = k.site_id AND lst.charger_id = k.charger_id
"""

QUERIES["charger_utilization"] = _ctes(*CLEAN) + _usage() + f"""
, found AS (
  SELECT site_id, unnest({_reporting_ids()}) AS charger_id FROM clean_telemetry GROUP BY site_id
)
SELECT f.site_id, CAST(f.charger_id AS INTEGER) AS charger_id,
  coalesce(u.total_energy_delivered_kwh, 0.0) AS total_energy_delivered_kwh,
  coalesce(c.pct_time_charging, 0.0) AS pct_time_charging
FROM found f
LEFT JOIN usage u ON u.site_id = f.site_id AND u.charger_id = f.charger_id
LEFT JOIN charging c ON c.site_id = f.site_id AND c.charger_id = f.charger_id
"""

QUERIES["charger_utilization_by_register"] = _ctes(*CLEAN) + _usage() + """
SELECT r.charger_serial, r.site_id, CAST(r.charger_id AS INTEGER) AS charger_id, r.model_name,
  r.rated_power_w, c.site_id IS NOT NULL AS reporting,
  coalesce(u.total_energy_delivered_kwh, 0.0) AS total_energy_delivered_kwh,
  coalesce(c.pct_time_charging, 0.0) AS pct_time_charging
FROM chargers r
LEFT JOIN usage u ON u.site_id = r.site_id AND u.charger_id = r.charger_id
LEFT JOIN charging c ON c.site_id = r.site_id AND c.charger_id = r.charger_id
"""

QUERIES["signal_profile"] = _ctes(*FEATURES) + """
, long AS (
  SELECT site_id, unnest(['pv_w', 'total_ev_power_demand', 'total_evs_connected']) AS signal,
    unnest([pv_w, total_ev_power_demand, total_evs_connected]) AS value FROM feature_table
)
SELECT site_id, signal, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY site_id, signal
"""

QUERIES["upsert_latest_readings"] = _ctes(*CLEAN) + f"""
SELECT {CLEAN_COLUMNS} FROM clean_telemetry
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY received_at DESC, row_id DESC) = 1
"""


QUERIES["daily_energy_balance"] = _ctes(*INTERVALS) + """
, powers AS (
  SELECT i.site_id, coalesce(pv_w, 0) AS p, total_ev_power_demand AS e,
    CAST((i.ts AT TIME ZONE 'UTC') AT TIME ZONE coalesce(z.name, 'UTC') AS DATE) AS local_day
  FROM intervals i JOIN sites s ON s.site_id = i.site_id LEFT JOIN pg_timezone_names() z ON z.name = s.time_zone
)
SELECT site_id, local_day, count(*) AS n_intervals, sum(p) / 4000 AS pv_kwh, sum(e) / 4000 AS ev_kwh,
  sum(greatest(0, e - p)) / 4000 AS import_kwh, sum(greatest(0, p - e)) / 4000 AS export_kwh,
  sum(greatest(0, least(p, e))) / 4000 AS solar_used_kwh,
  CASE WHEN sum(e) <> 0 THEN sum(greatest(0, least(p, e))) / sum(e) END AS solar_share
FROM powers GROUP BY site_id, local_day
"""

QUERIES["telemetry_outages"] = _ctes(*CONTROL, limits=(config.DEFAULT_GRID_LIMIT_W,)) + """
, heard AS (
  SELECT site_id, bucket, min(ts) AS first_ts, max(ts) AS last_ts FROM row_totals GROUP BY site_id, bucket
),
gaps AS (
  SELECT site_id, lag(bucket) OVER w + INTERVAL 15 MINUTE AS outage_start, bucket AS outage_end,
    (epoch_us(first_ts) - epoch_us(lag(last_ts) OVER w)) / 1e6 AS silence_s
  FROM heard WINDOW w AS (PARTITION BY site_id ORDER BY bucket)
)
SELECT g.site_id, g.outage_start, g.outage_end,
  CAST((epoch_us(g.outage_end) - epoch_us(g.outage_start)) / 900000000 AS BIGINT) AS n_intervals, g.silence_s,
  count(d.ts) AS n_throttle
FROM gaps g LEFT JOIN decisions d
  ON d.site_id = g.site_id AND d.status = 'throttle' AND d.ts >= g.outage_start AND d.ts < g.outage_end
WHERE g.outage_start < g.outage_end GROUP BY ALL
"""

QUERIES["signal_drift"] = _ctes(*FEATURES) + """
, long AS (
  SELECT site_id, split, unnest(['solar_radiation', 'temperature', 'humidity', 'wind_speed', 'pv_w',
      'total_ev_power_demand', 'total_evs_connected']) AS signal,
    unnest([solar_radiation, temperature, humidity, wind_speed, pv_w, total_ev_power_demand, total_evs_connected]) AS value
  FROM feature_table
),
totals AS (
  SELECT site_id, signal, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
    avg(value) FILTER (WHERE split = 'train') AS mean_train, avg(value) FILTER (WHERE split = 'test') AS mean_test
  FROM long WHERE value IS NOT NULL GROUP BY ALL
),
below AS (
  SELECT site_id, signal, round(value, 6) AS v, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
  FROM long WHERE value IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT site_id, signal, sum(a) OVER w AS a, sum(b) OVER w AS b FROM below WINDOW w AS (PARTITION BY site_id, signal ORDER BY v)
)
SELECT t.*, max(abs(s.a / t.n_train - s.b / t.n_test)) AS ks
FROM totals t JOIN shares s USING (site_id, signal) WHERE t.n_train > 0 AND t.n_test > 0 GROUP BY ALL
"""


def _charger_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT site_id, {i} AS charger_id, ts, row_id, "
        + ", ".join(f"charger_{i}_{s} AS {s}" for s in config.CHARGER_SIGNALS) + " FROM clean_telemetry"
        for i in config.DEFAULT_CHARGER_IDS)


QUERIES["charging_sessions"] = _ctes(*CLEAN) + f""", readings AS ({_charger_rows()}),
states AS (
  SELECT site_id, charger_id, ts, row_id, connected > 0 AS c, lag(connected > 0) OVER w AS p
  FROM readings WHERE connected IS NOT NULL WINDOW w AS (PARTITION BY site_id, charger_id ORDER BY ts, row_id)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE c AND p IS NOT TRUE) OVER (PARTITION BY site_id, charger_id ORDER BY ts, row_id) AS session
  FROM states
),
spans AS (
  SELECT site_id, charger_id, session, min((ts, row_id)) FILTER (WHERE c) AS a, max((ts, row_id)) FILTER (WHERE c) AS b,
    arg_min(row_id, (ts, row_id)) FILTER (WHERE c) AS first_row_id, min(ts) FILTER (WHERE c) AS session_start,
    max(ts) FILTER (WHERE c) AS session_end, count(*) FILTER (WHERE c) AS n_readings, bool_or(NOT c) AS ended
  FROM numbered WHERE session > 0 GROUP BY ALL
),
inside AS (
  SELECT s.site_id, s.charger_id, s.session, r.ts, r.row_id, r.energy, r.power, r.charging
  FROM spans s JOIN readings r ON r.site_id = s.site_id AND r.charger_id = s.charger_id
    AND r.ts >= s.session_start AND r.ts <= s.session_end AND (r.ts, r.row_id) >= s.a AND (r.ts, r.row_id) <= s.b
),
steps AS (
  SELECT site_id, charger_id, session, energy - lag(energy) OVER (PARTITION BY site_id, charger_id, session ORDER BY ts, row_id) AS step
  FROM inside WHERE energy IS NOT NULL
),
energies AS (SELECT site_id, charger_id, session, sum(greatest(step, 0)) AS wh FROM steps WHERE step IS NOT NULL GROUP BY ALL),
levels AS (SELECT site_id, charger_id, session, max(power) AS peak, avg(charging) AS share FROM inside GROUP BY ALL)
SELECT s.site_id, CAST(s.charger_id AS INTEGER) AS charger_id, first_row_id, session_start, session_end, n_readings, ended,
  coalesce(e.wh, 0) / 1000.0 AS energy_kwh, l.peak AS peak_power_w, l.share AS charging_share
FROM spans s LEFT JOIN energies e USING (site_id, charger_id, session) LEFT JOIN levels l USING (site_id, charger_id, session)
"""

_CHARGER_POWERS = "\nUNION ALL\n".join(
    f"SELECT site_id, bucket, {i} AS charger_id, charger_{i}_power AS power, charger_{i}_connected AS connected FROM row_totals"
    for i in config.DEFAULT_CHARGER_IDS)

QUERIES["inspection_worklist"] = _ctes(*CONTROL, limits=(config.STRICT_GRID_LIMIT_W,)) + f""", powers AS ({_CHARGER_POWERS}),
evidence AS (
  SELECT d.site_id, d.ts, max(r.ts) AS bucket FROM decisions d JOIN resampled r ON r.site_id = d.site_id AND r.ts <= d.ts
  WHERE d.status = 'inspect' GROUP BY ALL
),
silent AS (SELECT site_id, charger_id, count(connected) = 0 AS never_reports FROM powers GROUP BY ALL)
SELECT e.site_id, CAST(charger_id AS INTEGER) AS charger_id, count(DISTINCT e.ts) AS n_inspections, min(e.ts) AS first_ts,
  max(e.ts) AS last_ts, max(power) AS max_power_w, any_value(never_reports) AS never_reports
FROM evidence e JOIN powers p USING (site_id, bucket) JOIN silent USING (site_id, charger_id) WHERE power > 0 GROUP BY ALL
"""

QUERIES["decisions_as_known"] = _ctes(*CONTROL, limits=(config.DEFAULT_GRID_LIMIT_W,)) + """
, due AS (
  SELECT d.site_id, d.ts, any_value(d.status) AS final_status, max(r.bucket) FILTER (WHERE r.pv_w IS NOT NULL) AS pv_bucket, max(r.bucket) AS bucket
  FROM decisions d LEFT JOIN row_totals r ON r.site_id = d.site_id AND r.bucket <= d.ts AND r.received_at <= d.ts + INTERVAL 15 MINUTE
  GROUP BY ALL
),
known AS (
  SELECT d.site_id, d.ts, any_value(final_status) AS final_status, avg(r.pv_w) FILTER (WHERE r.bucket = pv_bucket) AS known_pv_w,
    avg(r.total_ev_power_demand) FILTER (WHERE r.bucket = d.bucket) AS known_ev_w,
    CAST(round_even(max(r.total_evs_connected) FILTER (WHERE r.bucket = d.bucket), 0) AS BIGINT) AS known_evs_connected
  FROM due d LEFT JOIN row_totals r ON r.site_id = d.site_id AND r.bucket IN (d.pv_bucket, d.bucket)
    AND r.received_at <= d.ts + INTERVAL 15 MINUTE GROUP BY d.site_id, d.ts
),
missing AS (
  SELECT site_id, bucket AS ts, count(*) AS n_missing FROM row_totals WHERE received_at > bucket + INTERVAL 15 MINUTE GROUP BY ALL
)
SELECT site_id, ts, known_pv_w, known_ev_w, known_evs_connected,
  CASE WHEN known_pv_w IS NULL OR known_ev_w IS NULL OR known_evs_connected IS NULL THEN NULL
    WHEN known_ev_w - (known_pv_w + 5000.0) <= 0 THEN 'stable' WHEN known_evs_connected <= 0 THEN 'inspect' ELSE 'throttle' END AS known_status,
  final_status, coalesce(n_missing, 0) AS n_missing
FROM known LEFT JOIN missing USING (site_id, ts)
"""

QUERIES["deferred_charging"] = _ctes(*INTERVALS) + f"""
, steps AS (
  SELECT site_id, ts, unnest({_limits(config.SWEEP_GRID_LIMITS_W)}) AS grid_limit_w, greatest(0, total_ev_power_demand) / 4 AS asked,
    coalesce(pv_w, 0) AS pv FROM intervals
),
balances AS (
  SELECT *, sum(asked - greatest(0, pv + grid_limit_w) / 4) OVER (PARTITION BY site_id, grid_limit_w ORDER BY ts) AS balance FROM steps
),
queue AS (
  SELECT *, balance - least(0, min(balance) OVER (PARTITION BY site_id, grid_limit_w ORDER BY ts)) AS held FROM balances
),
waits AS (
  SELECT *, CASE WHEN held > 0.001 THEN held ELSE 0 END AS waiting,
    count(*) FILTER (WHERE held <= 0.001) OVER (PARTITION BY site_id, grid_limit_w ORDER BY ts) AS run FROM queue
),
runs AS (SELECT site_id, grid_limit_w, run, count(*) FILTER (WHERE waiting > 0) AS n FROM waits GROUP BY ALL),
longest AS (SELECT site_id, grid_limit_w, max(n) AS longest_wait FROM runs GROUP BY ALL)
SELECT site_id, grid_limit_w, count(*) AS n_intervals, sum(asked) / 1000 AS demand_kwh, count(*) FILTER (WHERE waiting > 0) AS n_waiting,
  any_value(longest_wait) AS longest_wait, max(waiting) / 1000 AS max_waiting_kwh, arg_max(waiting, ts) / 1000 AS left_kwh
FROM waits JOIN longest USING (site_id, grid_limit_w) GROUP BY ALL
"""


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
