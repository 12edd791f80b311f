WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
landed AS (
  SELECT file_name, CAST(min(landed_at) AS DATE) + 1 AS day FROM landing_files WHERE file_name LIKE '%.csv' GROUP BY file_name
),
counted AS (
  SELECT pulocationid, trip_type, payment_type, day, CASE WHEN regexp_full_match(trim(fare_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount, ws.w) AS DOUBLE) END AS fare
  FROM trip_lines JOIN landed ON file_name = source_file, ws
),
days AS (SELECT DISTINCT pulocationid, trip_type, payment_type, day FROM counted)
SELECT d.pulocationid, d.trip_type, d.payment_type, d.day AS valid_from,
       (SELECT min(n.day) FROM days n WHERE n.day > d.day AND n.pulocationid IS NOT DISTINCT FROM d.pulocationid
          AND n.trip_type IS NOT DISTINCT FROM d.trip_type AND n.payment_type IS NOT DISTINCT FROM d.payment_type) AS valid_to,
       count(*) AS lines, sum(c.fare) AS total_fare_amount
FROM days d JOIN counted c ON c.day <= d.day AND c.pulocationid IS NOT DISTINCT FROM d.pulocationid
  AND c.trip_type IS NOT DISTINCT FROM d.trip_type AND c.payment_type IS NOT DISTINCT FROM d.payment_type
GROUP BY 1, 2, 3, 4
