WITH stops AS (
  SELECT dispatch_id, base_code, unnest(stops) AS s FROM dispatch_log
)
SELECT dispatch_id, base_code, s.seq AS seq, s.location_id AS location_id, s.memo AS memo,
       CAST(coalesce(len(s.fees), 0) AS INTEGER) AS fee_count,
       list_sum(list_transform(s.fees, lambda f: f.amount)) AS fee_total
FROM stops
