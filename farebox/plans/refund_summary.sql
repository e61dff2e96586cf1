WITH {{kept_trips}}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       payment_type, count(*) AS refunds, sum(-total_amount) AS refunded_amount
FROM kept WHERE total_amount < 0 GROUP BY 1, 2, 3
