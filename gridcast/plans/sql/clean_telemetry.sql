-- Clean telemetry and quarantine over the views telemetry_raw and sites.
-- Reading time: trimmed; date, space or T, time, optional fraction (cut to
-- microseconds), offset +hh:mm / -hh:mm / Z / none (UTC). Times are kept as
-- naive UTC timestamps, computed from epoch values so the session time zone
-- does not matter.
raw_parsed AS (
  SELECT r.*,
    regexp_extract(trim(reading_time),
      '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$',
      ['d', 't', 'f', 'o']) AS _m,
    regexp_full_match(coalesce(trim(reading_time), ''),
      '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?') AS _ok,
    make_timestamp(epoch_us(received_at)) AS _received
  FROM telemetry_raw r
),
raw_timed AS (
  SELECT *,
    CASE WHEN _ok THEN
      try_strptime(_m.d || ' ' || _m.t || '.' || rpad(left(_m.f, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
      - to_minutes(CASE WHEN _m.o IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN left(_m.o, 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr(_m.o, 2, 2) AS INTEGER) * 60 + CAST(substr(_m.o, 5, 2) AS INTEGER))
                   END)
    END AS _ts
  FROM raw_parsed
),
raw_classified AS (
  SELECT t.*,
    CASE WHEN t._ts IS NULL THEN 'unparseable'
         WHEN s.site_id IS NULL THEN 'unknown_site'
         WHEN t._ts > t._received THEN 'after_receipt'
         WHEN t._ts < make_timestamp(epoch_us(s.commissioned_at)) THEN 'before_commissioning'
    END AS reason
  FROM raw_timed t LEFT JOIN sites s ON t.site_id = s.site_id
),
quarantine AS (
  SELECT row_id, site_id, reading_time, received_at, reason FROM raw_classified
  WHERE reason IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id) = 1
),
clean_telemetry AS (
  SELECT row_id, site_id, _ts AS ts, _received AS received_at,
    {signals},
    gateway_msg, CAST(_ts AS DATE) AS date
  FROM raw_classified
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY row_id) = 1
)
