WITH per_file AS (
  SELECT source_file, count(*) AS lines, count(DISTINCT line) AS distinct_lines, list_sort(list(DISTINCT line)) AS content
  FROM (SELECT source_file, to_json([vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge])::VARCHAR AS line FROM trip_lines)
  GROUP BY source_file
),
first_landed AS (
  SELECT file_name, min(landed_at) AS t FROM landing_files GROUP BY file_name
),
ranked AS (
  SELECT source_file, row_number() OVER (PARTITION BY content ORDER BY t NULLS LAST, source_file) AS place
  FROM per_file LEFT JOIN first_landed ON file_name = source_file
)
SELECT * EXCLUDE (congestion_surcharge)
FROM trip_lines
WHERE source_file IN (SELECT source_file FROM ranked WHERE place = 1)
