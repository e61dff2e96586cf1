WITH {{kept_trips}}
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS quarter,
       VendorID, count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM kept GROUP BY 1, 2, 3
