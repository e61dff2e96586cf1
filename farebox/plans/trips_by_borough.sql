WITH {{kept_trips}}
SELECT z.borough, count(*) AS trips, sum(k.total_amount) AS revenue, avg(k.trip_distance) AS avg_distance
FROM kept k LEFT JOIN zone_lookup z ON z.location_id = k.PULocationID
GROUP BY 1
