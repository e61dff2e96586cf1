SELECT * FROM trip_records
