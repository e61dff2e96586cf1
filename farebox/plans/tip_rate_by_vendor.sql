WITH {{kept_trips}}
SELECT VendorID, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, count(*) AS trips,
       avg(tip_amount / fare_amount) AS avg_tip_rate, avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share
FROM kept WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1, 2
