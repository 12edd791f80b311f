SELECT base_code, CAST(requested_at AS DATE) AS day, count(*) AS dispatches,
       sum(fare_quote) AS quoted_fare
FROM dispatch_log
GROUP BY 1, 2
