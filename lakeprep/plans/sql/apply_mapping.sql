WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
)
SELECT CASE WHEN regexp_full_match(trim(vendorid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(vendorid, ws.w) AS BIGINT) END AS vendorid,
       lpep_pickup_datetime,
       lpep_dropoff_datetime,
       store_and_fwd_flag,
       CASE WHEN regexp_full_match(trim(ratecodeid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(ratecodeid, ws.w) AS BIGINT) END AS ratecodeid,
       CASE WHEN regexp_full_match(trim(pulocationid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid, ws.w) AS BIGINT) END AS pulocationid,
       CASE WHEN regexp_full_match(trim(dolocationid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(dolocationid, ws.w) AS BIGINT) END AS dolocationid,
       CASE WHEN regexp_full_match(trim(passenger_count, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(passenger_count, ws.w) AS BIGINT) END AS passenger_count,
       CASE WHEN regexp_full_match(trim(trip_distance, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(trip_distance, ws.w) AS DOUBLE) END AS trip_distance,
       CASE WHEN regexp_full_match(trim(fare_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount, ws.w) AS DOUBLE) END AS fare_amount,
       CASE WHEN regexp_full_match(trim(extra, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra, ws.w) AS DOUBLE) END AS extra,
       CASE WHEN regexp_full_match(trim(mta_tax, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax, ws.w) AS DOUBLE) END AS mta_tax,
       CASE WHEN regexp_full_match(trim(tip_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount, ws.w) AS DOUBLE) END AS tip_amount,
       CASE WHEN regexp_full_match(trim(tolls_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount, ws.w) AS DOUBLE) END AS tolls_amount,
       ehail_fee,
       CASE WHEN regexp_full_match(trim(improvement_surcharge, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge, ws.w) AS DOUBLE) END AS improvement_surcharge,
       CASE WHEN regexp_full_match(trim(total_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ws.w) AS DOUBLE) END AS total_amount,
       CASE WHEN regexp_full_match(trim(payment_type, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type, ws.w) AS BIGINT) END AS payment_type,
       CASE WHEN regexp_full_match(trim(trip_type, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_type, ws.w) AS BIGINT) END AS trip_type,
       CASE WHEN regexp_full_match(trim(congestion_surcharge, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(congestion_surcharge, ws.w) AS DOUBLE) END AS congestion_surcharge
FROM trip_lines, ws
