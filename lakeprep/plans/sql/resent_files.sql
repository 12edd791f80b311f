WITH per_file AS (
  SELECT source_file, count(*) AS lines, count(DISTINCT line) AS distinct_lines, list_sort(list(DISTINCT line)) AS content
  FROM (SELECT source_file, to_json([vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge])::VARCHAR AS line FROM trip_lines)
  GROUP BY source_file
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.distinct_lines, a.lines AS lines_a, b.lines AS lines_b
FROM per_file a JOIN per_file b ON a.content = b.content AND a.source_file < b.source_file
