WITH sizes AS (
  SELECT file_name, arg_max(size_bytes, landed_at) AS size_bytes
  FROM landing_files
  WHERE regexp_full_match(file_name, '.*\.csv')
  GROUP BY file_name
),
counts AS (
  SELECT source_file AS file_name, count(*) AS line_count FROM trip_lines GROUP BY source_file
)
SELECT s.file_name, s.size_bytes, c.line_count
FROM sizes s JOIN counts c ON c.file_name = s.file_name
