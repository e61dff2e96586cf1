WITH {{kept_trips}},
d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM kept GROUP BY 1),
s AS (
  SELECT *, avg(trips) OVER g AS peer_mean, stddev_pop(trips) OVER g AS peer_stddev
  FROM d WINDOW g AS (PARTITION BY year(pickup_date), month(pickup_date), dayofweek(pickup_date))
)
SELECT pickup_date, trips, peer_mean, peer_stddev, (trips - peer_mean) / peer_stddev AS z
FROM s WHERE peer_stddev > 0 AND abs((trips - peer_mean) / peer_stddev) > 2
