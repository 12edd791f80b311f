WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
pickups AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(pulocationid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid, ws.w) AS BIGINT) END AS zone,
         CASE WHEN regexp_full_match(lpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) END AS pickup_at
  FROM trip_lines, ws
)
SELECT dispatch_id, CAST(pickup_zone AS BIGINT) AS pickup_zone, requested_at, min(pickup_at) AS next_pickup_at,
       (epoch_us(min(pickup_at)) - epoch_us(requested_at)) / 1e6 AS wait_seconds
FROM dispatch_log LEFT JOIN pickups ON zone = pickup_zone AND pickup_at >= requested_at
GROUP BY dispatch_id, pickup_zone, requested_at
