WITH {{kept_trips}},
counts AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         PULocationID, count(*) AS trips
  FROM kept GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, PULocationID ASC NULLS LAST) AS INTEGER) AS rank
  FROM counts
)
SELECT r.year, r.month, r.rank, r.PULocationID, z.zone, r.trips
FROM ranked r LEFT JOIN zone_lookup z ON z.location_id = r.PULocationID
WHERE r.rank <= 10
