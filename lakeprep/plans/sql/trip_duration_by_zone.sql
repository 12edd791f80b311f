WITH timed AS (
  SELECT pulocationid, CASE WHEN regexp_full_match(lpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) END AS p, CASE WHEN regexp_full_match(lpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(lpep_dropoff_datetime AS TIMESTAMP) END AS d
  FROM trip_lines
)
SELECT pulocationid, count(*) AS trips,
       avg((epoch(d) - epoch(p)) / 60.0) AS mean_minutes,
       max((epoch(d) - epoch(p)) / 60.0) AS max_minutes
FROM timed
WHERE p IS NOT NULL AND d IS NOT NULL AND d >= p
GROUP BY pulocationid
