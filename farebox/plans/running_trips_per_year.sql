WITH {{kept_trips}},
m AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         count(*) AS trips, sum(total_amount) AS revenue
  FROM kept GROUP BY 1, 2
)
SELECT year, month, trips,
       CAST(sum(trips) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_trips,
       sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM m
