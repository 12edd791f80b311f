WITH timed AS (
  SELECT source_file, CASE WHEN regexp_full_match(lpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) END AS p,
         TRY_CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2})', 1) || '-01 00:00:00' AS TIMESTAMP) AS month_start
  FROM trip_lines
)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE p < month_start) AS late_lines,
       count(*) FILTER (WHERE p IS NULL) AS unreadable_pickups
FROM timed
GROUP BY source_file
