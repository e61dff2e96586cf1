WITH {{kept_trips}},
moves AS (
  SELECT PULocationID AS location_id, tpep_pickup_datetime AS moved_at, 1 AS dep, 0 AS arr FROM kept
  UNION ALL
  SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM kept
),
hourly AS (
  SELECT location_id, CAST(moved_at AS DATE) AS service_date, hour(moved_at) AS hour, sum(dep) AS departures, sum(arr) AS arrivals
  FROM moves WHERE location_id IS NOT NULL AND moved_at IS NOT NULL
  GROUP BY ALL
)
SELECT *, (SELECT sum(h.arrivals - h.departures) FROM hourly h
           WHERE h.location_id = o.location_id AND h.service_date = o.service_date AND h.hour <= o.hour) AS balance
FROM hourly o
