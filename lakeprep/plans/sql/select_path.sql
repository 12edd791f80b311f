SELECT dispatch_id,
       list_transform(stops, lambda s: s.location_id) AS stop_location_ids,
       flatten(list_transform(stops, lambda s: coalesce(list_transform(s.fees, lambda f: f.amount), []::DOUBLE[]))) AS fee_amounts
FROM dispatch_log
