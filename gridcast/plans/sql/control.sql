-- Persistence forecasts of the test rows and the throttling rule at the
-- limits listed in {limits} (deficit, vehicles rounded half to even, status).
persistence AS (
  SELECT site_id, ts, 'persistence' AS model, 0 AS seed, pv_w AS predicted_pv,
    total_ev_power_demand AS predicted_ev, target_pv_next_15m AS actual_pv,
    target_ev_next_15m AS actual_ev, total_evs_connected AS evs_connected
  FROM feature_table WHERE split = 'test'
),
limited AS (
  SELECT *, unnest({limits}) AS grid_limit_w FROM persistence
),
decided AS (
  SELECT *,
    greatest(0.0, predicted_ev - (predicted_pv + grid_limit_w)) AS deficit_w,
    CAST(round_even(evs_connected, 0) AS BIGINT) AS vehicles,
    greatest(0.0, actual_ev - (actual_pv + grid_limit_w)) AS actual_deficit_w
  FROM limited
),
decisions AS (
  SELECT *, CASE WHEN deficit_w = 0 THEN 'stable' WHEN vehicles <= 0 THEN 'inspect' ELSE 'throttle' END AS status,
    CASE WHEN deficit_w > 0 AND vehicles > 0 THEN deficit_w / vehicles END AS reduction_per_ev_w
  FROM decided
)
