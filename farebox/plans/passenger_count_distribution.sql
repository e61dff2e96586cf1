WITH {{kept_trips}},
c AS (SELECT passenger_count, count(*) AS trips FROM kept GROUP BY 1)
SELECT passenger_count, trips, trips / sum(trips) OVER () AS share FROM c
