WITH {{kept_trips}},
t AS (
  SELECT *, total_amount IS NULL OR abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
         + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) > 0.005 AS bad
  FROM kept
)
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS mismatched,
       sum(CASE WHEN bad THEN 1 ELSE 0 END) / count(*) AS mismatch_share
FROM t GROUP BY 1, 2
