WITH {{kept_trips}}
SELECT * FROM trip_rows WHERE store_and_fwd_flag IS NULL OR length(store_and_fwd_flag) <= 1
