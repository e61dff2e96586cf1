WITH {{kept_trips}},
h AS (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n FROM kept GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, hour ASC) AS rn,
         sum(n) OVER (PARTITION BY PULocationID) AS total
  FROM h
)
SELECT PULocationID, hour, n AS trips_in_hour, n / total AS share FROM r WHERE rn = 1
