WITH stops AS (
  SELECT dispatch_id, CAST(s AS INTEGER) AS stop_no, stops[s].fees AS fees
  FROM dispatch_log, unnest(range(1, len(stops) + 1)) AS positions(s)
)
SELECT dispatch_id, stop_no, CAST(f AS INTEGER) AS fee_no, fees[f].code AS code, fees[f].amount AS amount
FROM stops, unnest(range(1, len(fees) + 1)) AS positions(f)
