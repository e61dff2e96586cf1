WITH {{kept_trips}}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, dayname(CAST(tpep_pickup_datetime AS DATE)) AS day_name,
       count(*) AS trips, sum(total_amount) AS revenue
FROM kept GROUP BY 1, 2
