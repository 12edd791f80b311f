SELECT file_path, count(*) AS arrivals, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       (count(DISTINCT size_bytes) > 1 OR count(DISTINCT etag) > 1) AS changed
FROM landing_files
GROUP BY file_path
HAVING count(*) >= 2
