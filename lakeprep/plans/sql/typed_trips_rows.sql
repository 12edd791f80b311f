SELECT * FROM typed_trips
