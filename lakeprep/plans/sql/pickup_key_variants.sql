WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
per_text AS (
  SELECT pulocationid, count(*) AS lines FROM trip_lines GROUP BY pulocationid
),
parsed AS (
  SELECT pulocationid, CASE WHEN regexp_full_match(trim(pulocationid, ws.w), '[+-]?[0-9]+') THEN TRY_CAST(trim(pulocationid, ws.w) AS BIGINT) END AS location_id, lines FROM per_text, ws
)
SELECT pulocationid, location_id, lines
FROM parsed
WHERE location_id IN (
  SELECT location_id FROM parsed WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
)
