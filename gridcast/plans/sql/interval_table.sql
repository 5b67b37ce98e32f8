-- Per-row totals (nulls count as 0), 15-minute means / max, then every
-- bucket between each site's first and last with values carried forward.
row_totals AS (
  SELECT *, {demand} AS total_ev_power_demand, {connected} AS total_evs_connected,
    make_timestamp(epoch_us(ts) - epoch_us(ts) % 900000000) AS bucket
  FROM clean_telemetry
),
resampled AS (
  SELECT site_id, bucket AS ts,
    avg(solar_radiation) AS solar_radiation, avg(temperature) AS temperature,
    avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(pv_w) AS pv_w,
    avg(total_ev_power_demand) AS total_ev_power_demand,
    max(total_evs_connected) AS total_evs_connected, count(*) AS n_rows
  FROM row_totals GROUP BY site_id, bucket
),
bucket_grid AS (
  SELECT site_id, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
  FROM resampled GROUP BY site_id
),
gap_filled AS (
  SELECT g.site_id, g.ts,
    last_value(r.solar_radiation IGNORE NULLS) OVER w AS solar_radiation,
    last_value(r.temperature IGNORE NULLS) OVER w AS temperature,
    last_value(r.humidity IGNORE NULLS) OVER w AS humidity,
    last_value(r.wind_speed IGNORE NULLS) OVER w AS wind_speed,
    last_value(r.pv_w IGNORE NULLS) OVER w AS pv_w,
    last_value(r.total_ev_power_demand IGNORE NULLS) OVER w AS total_ev_power_demand,
    last_value(r.total_evs_connected IGNORE NULLS) OVER w AS total_evs_connected,
    r.site_id IS NULL AS filled
  FROM bucket_grid g LEFT JOIN resampled r ON g.site_id = r.site_id AND g.ts = r.ts
  WINDOW w AS (PARTITION BY g.site_id ORDER BY g.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
intervals AS (
  SELECT site_id, ts, solar_radiation, temperature, humidity, wind_speed, pv_w,
    total_ev_power_demand, total_evs_connected
  FROM gap_filled
)
