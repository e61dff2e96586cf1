WITH {{kept_trips}},
medians AS (
  SELECT PULocationID, hour(tpep_pickup_datetime) AS hour, count(*) AS trips,
         quantile_disc(trip_distance / (dur / 60), 0.5) AS median_speed_mph
  FROM kept WHERE PULocationID IS NOT NULL AND trip_distance > 0 AND dur > 0
  GROUP BY ALL
)
SELECT *, max(median_speed_mph) OVER (PARTITION BY PULocationID) / median_speed_mph AS delay_factor FROM medians
