WITH {{kept_trips}},
m AS (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS period, count(*) AS trips FROM kept GROUP BY 1
)
SELECT CAST(year(a.period) AS INTEGER) AS year, CAST(month(a.period) AS INTEGER) AS month, a.trips,
       b.trips AS prev_trips, a.trips / b.trips - 1 AS growth
FROM m a LEFT JOIN m b ON b.period = a.period - INTERVAL 1 MONTH
