WITH ws AS (
  -- Python's 29 whitespace characters (what str.strip() removes)
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
gaps AS (
  SELECT source_file, round(CASE WHEN regexp_full_match(trim(total_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ws.w) AS DOUBLE) END
    - coalesce(CASE WHEN regexp_full_match(trim(fare_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fare_amount, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(extra, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(extra, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(mta_tax, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mta_tax, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(tip_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tip_amount, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(tolls_amount, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tolls_amount, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(ehail_fee, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ehail_fee, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(improvement_surcharge, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge, ws.w) AS DOUBLE) END, 0)
    - coalesce(CASE WHEN regexp_full_match(trim(congestion_surcharge, ws.w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(congestion_surcharge, ws.w) AS DOUBLE) END, 0)
    , 9) AS gap
  FROM trip_lines, ws
)
SELECT source_file, count(*) AS lines, count(*) FILTER (gap IS NULL) AS unchecked_lines,
       count(*) FILTER (abs(gap) > 0.005) AS gap_lines, coalesce(sum(gap) FILTER (abs(gap) > 0.005), 0) AS gap_total
FROM gaps
GROUP BY source_file
