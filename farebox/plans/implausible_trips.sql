WITH {{kept_trips}},
t AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) AS secs
  FROM kept
),
r AS (
  SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
         CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
              WHEN secs < 0 THEN 'negative_duration'
              WHEN secs = 0 THEN 'zero_duration'
              WHEN secs > 86400 THEN 'over_24_hours'
              WHEN trip_distance > 500 THEN 'distance_over_500'
              WHEN trip_distance * 3600 / secs > 100 THEN 'speed_over_100_mph' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
