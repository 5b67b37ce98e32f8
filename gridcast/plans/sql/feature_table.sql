-- Time encodings, lags, one-hour rolling means and next-interval targets on
-- the filled series; rows with nulls dropped (weather columns null in every
-- row of a site excepted); first floor(0.8 n) rows per site are 'train'.
feature_rows AS (
  SELECT *,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_sin,
    cos(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_cos,
    lag(pv_w, 1) OVER w AS pv_lag_1, lag(pv_w, 2) OVER w AS pv_lag_2, lag(pv_w, 4) OVER w AS pv_lag_4,
    lag(total_ev_power_demand, 1) OVER w AS ev_demand_lag_1,
    lag(total_ev_power_demand, 2) OVER w AS ev_demand_lag_2,
    lag(total_ev_power_demand, 4) OVER w AS ev_demand_lag_4,
    lag(total_evs_connected, 1) OVER w AS connected_lag_1,
    lag(total_evs_connected, 2) OVER w AS connected_lag_2,
    lag(total_evs_connected, 4) OVER w AS connected_lag_4,
    CASE WHEN count(pv_w) OVER r = 4 THEN avg(pv_w) OVER r END AS pv_roll_mean_1h,
    CASE WHEN count(total_ev_power_demand) OVER r = 4 THEN avg(total_ev_power_demand) OVER r END AS ev_roll_mean_1h,
    lead(pv_w) OVER w AS target_pv_next_15m,
    lead(total_ev_power_demand) OVER w AS target_ev_next_15m,
    bool_or(solar_radiation IS NOT NULL) OVER s AS _has_rad,
    bool_or(temperature IS NOT NULL) OVER s AS _has_temp,
    bool_or(humidity IS NOT NULL) OVER s AS _has_hum,
    bool_or(wind_speed IS NOT NULL) OVER s AS _has_wind
  FROM intervals
  WINDOW w AS (PARTITION BY site_id ORDER BY ts),
         r AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         s AS (PARTITION BY site_id)
),
complete_rows AS (
  SELECT * FROM feature_rows
  WHERE (solar_radiation IS NOT NULL OR NOT _has_rad) AND (temperature IS NOT NULL OR NOT _has_temp)
    AND (humidity IS NOT NULL OR NOT _has_hum) AND (wind_speed IS NOT NULL OR NOT _has_wind)
    AND pv_w IS NOT NULL AND total_ev_power_demand IS NOT NULL AND total_evs_connected IS NOT NULL
    AND pv_lag_1 IS NOT NULL AND pv_lag_2 IS NOT NULL AND pv_lag_4 IS NOT NULL
    AND ev_demand_lag_1 IS NOT NULL AND ev_demand_lag_2 IS NOT NULL AND ev_demand_lag_4 IS NOT NULL
    AND connected_lag_1 IS NOT NULL AND connected_lag_2 IS NOT NULL AND connected_lag_4 IS NOT NULL
    AND pv_roll_mean_1h IS NOT NULL AND ev_roll_mean_1h IS NOT NULL
    AND target_pv_next_15m IS NOT NULL AND target_ev_next_15m IS NOT NULL
),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS position,
    count(*) OVER (PARTITION BY site_id) AS n
  FROM complete_rows
),
feature_table AS (
  SELECT site_id, ts, solar_radiation, temperature, humidity, wind_speed, pv_w,
    total_ev_power_demand, total_evs_connected, hour_sin, hour_cos, day_of_week_sin, day_of_week_cos,
    pv_lag_1, pv_lag_2, pv_lag_4, ev_demand_lag_1, ev_demand_lag_2, ev_demand_lag_4,
    connected_lag_1, connected_lag_2, connected_lag_4, pv_roll_mean_1h, ev_roll_mean_1h,
    target_pv_next_15m, target_ev_next_15m,
    CASE WHEN position <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM positioned
)
