WITH keyed AS (
  SELECT CASE WHEN regexp_matches(source_file, '-resend(\.[^.]*)?$')
              THEN regexp_replace(source_file, '-resend(\.[^.]*)?$', '\1') ELSE source_file END AS original_file,
         regexp_matches(source_file, '-resend(\.[^.]*)?$') AS is_resend,
         vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
  FROM trip_lines
),
resends AS (
  SELECT DISTINCT regexp_replace(source_file, '-resend(\.[^.]*)?$', '\1') AS original_file, source_file AS resend_file
  FROM trip_lines
  WHERE regexp_matches(source_file, '-resend(\.[^.]*)?$')
),
per_line AS (
  SELECT original_file, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
         count(*) FILTER (WHERE NOT is_resend) AS n_o,
         count(*) FILTER (WHERE is_resend) AS n_r
  FROM keyed
  WHERE original_file IN (SELECT original_file FROM resends)
  GROUP BY ALL
),
per_pair AS (
  SELECT original_file,
         CAST(sum(n_o) AS BIGINT) AS original_lines,
         CAST(sum(n_r) AS BIGINT) AS resend_lines,
         CAST(sum(greatest(n_o - n_r, 0)) AS BIGINT) AS lines_only_in_original,
         CAST(sum(greatest(n_r - n_o, 0)) AS BIGINT) AS lines_only_in_resend
  FROM per_line
  GROUP BY original_file
)
SELECT r.original_file, r.resend_file, p.original_lines, p.resend_lines, p.lines_only_in_original, p.lines_only_in_resend
FROM resends r JOIN per_pair p ON p.original_file = r.original_file
