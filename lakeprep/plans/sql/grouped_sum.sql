SELECT pulocationid, trip_type, payment_type, sum(fare_amount) AS total_fare_amount
FROM typed_trips
GROUP BY pulocationid, trip_type, payment_type
