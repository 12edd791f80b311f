WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
cells AS (
  SELECT 'vendorid' AS column_name, vendorid AS text, source_file FROM trip_lines
  UNION ALL SELECT 'lpep_pickup_datetime' AS column_name, lpep_pickup_datetime AS text, source_file FROM trip_lines
  UNION ALL SELECT 'lpep_dropoff_datetime' AS column_name, lpep_dropoff_datetime AS text, source_file FROM trip_lines
  UNION ALL SELECT 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS text, source_file FROM trip_lines
  UNION ALL SELECT 'ratecodeid' AS column_name, ratecodeid AS text, source_file FROM trip_lines
  UNION ALL SELECT 'pulocationid' AS column_name, pulocationid AS text, source_file FROM trip_lines
  UNION ALL SELECT 'dolocationid' AS column_name, dolocationid AS text, source_file FROM trip_lines
  UNION ALL SELECT 'passenger_count' AS column_name, passenger_count AS text, source_file FROM trip_lines
  UNION ALL SELECT 'trip_distance' AS column_name, trip_distance AS text, source_file FROM trip_lines
  UNION ALL SELECT 'fare_amount' AS column_name, fare_amount AS text, source_file FROM trip_lines
  UNION ALL SELECT 'extra' AS column_name, extra AS text, source_file FROM trip_lines
  UNION ALL SELECT 'mta_tax' AS column_name, mta_tax AS text, source_file FROM trip_lines
  UNION ALL SELECT 'tip_amount' AS column_name, tip_amount AS text, source_file FROM trip_lines
  UNION ALL SELECT 'tolls_amount' AS column_name, tolls_amount AS text, source_file FROM trip_lines
  UNION ALL SELECT 'ehail_fee' AS column_name, ehail_fee AS text, source_file FROM trip_lines
  UNION ALL SELECT 'improvement_surcharge' AS column_name, improvement_surcharge AS text, source_file FROM trip_lines
  UNION ALL SELECT 'total_amount' AS column_name, total_amount AS text, source_file FROM trip_lines
  UNION ALL SELECT 'payment_type' AS column_name, payment_type AS text, source_file FROM trip_lines
  UNION ALL SELECT 'trip_type' AS column_name, trip_type AS text, source_file FROM trip_lines
  UNION ALL SELECT 'congestion_surcharge' AS column_name, congestion_surcharge AS text, source_file FROM trip_lines
)
SELECT column_name,
       count(*) FILTER (WHERE text IS NULL) AS null_cells,
       count(*) FILTER (WHERE text IS NOT NULL AND trim(text, ws.w) = '') AS blank_cells,
       count(*) FILTER (WHERE text IS NOT NULL AND trim(text, ws.w) <> '' AND (
         (column_name IN ('vendorid', 'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count', 'payment_type', 'trip_type') AND (CASE WHEN regexp_full_match(trim(text, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(text, ws.w) AS BIGINT) END) IS NULL)
         OR (column_name IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge') AND (CASE WHEN regexp_full_match(trim(text, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(text, ws.w) AS DOUBLE) END) IS NULL))) AS bad_cells,
       count(DISTINCT text) AS distinct_texts
FROM cells, ws
GROUP BY column_name
