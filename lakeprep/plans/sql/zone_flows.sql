WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
pairs AS (
  SELECT CASE WHEN regexp_full_match(trim(pulocationid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid, ws.w) AS BIGINT) END AS pickup_id,
         CASE WHEN regexp_full_match(trim(dolocationid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid, ws.w) AS BIGINT) END AS dropoff_id,
         count(*) AS lines,
         sum(CASE WHEN regexp_full_match(trim(fare_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount, ws.w) AS DOUBLE) END) AS total_fare_amount
  FROM trip_lines, ws
  GROUP BY 1, 2
)
SELECT p.pickup_id, p.dropoff_id, a.zone AS pickup_zone, b.zone AS dropoff_zone, p.lines, p.total_fare_amount,
       p.lines / (SELECT sum(q.lines) FROM pairs q WHERE q.pickup_id IS NOT DISTINCT FROM p.pickup_id) AS share,
       coalesce(r.lines, 0) AS return_lines
FROM pairs p
LEFT JOIN pairs r ON r.pickup_id IS NOT DISTINCT FROM p.dropoff_id AND r.dropoff_id IS NOT DISTINCT FROM p.pickup_id
LEFT JOIN taxi_zones a ON a.location_id = p.pickup_id
LEFT JOIN taxi_zones b ON b.location_id = p.dropoff_id
