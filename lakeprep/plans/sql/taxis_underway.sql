WITH lines AS (SELECT DISTINCT * EXCLUDE (source_file) FROM trip_lines),
trips AS (
  SELECT TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) AS start_at, TRY_CAST(lpep_dropoff_datetime AS TIMESTAMP) AS end_at
  FROM lines
  WHERE regexp_full_match(lpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(lpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}')
    AND end_at > start_at
),
-- the number can only rise at a pickup; midnight starts with the trips of the days before
moments AS (SELECT start_at AS moment FROM trips UNION SELECT CAST(CAST(start_at AS DATE) AS TIMESTAMP) FROM trips),
underway AS (SELECT moment, count(start_at) AS n FROM moments LEFT JOIN trips ON start_at <= moment AND end_at > moment GROUP BY moment),
peaks AS (SELECT CAST(moment AS DATE) AS day, max(n) AS most FROM underway GROUP BY 1)
SELECT day, (SELECT count(*) FROM trips WHERE CAST(start_at AS DATE) = day) AS trips, most AS most_underway, min(moment) AS first_at
FROM peaks JOIN underway ON CAST(moment AS DATE) = day AND n = most
GROUP BY day, most
