SELECT dispatch_id, unnest(CASE WHEN tags IS NULL THEN [NULL::VARCHAR] ELSE tags END) AS tag
FROM dispatch_log
