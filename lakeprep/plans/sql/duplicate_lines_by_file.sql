WITH per_line AS (
  SELECT source_file, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, count(*) AS n
  FROM trip_lines
  GROUP BY ALL
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM per_line
GROUP BY source_file
