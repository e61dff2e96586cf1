WITH {{kept_trips}},
days AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
         unnest(generate_series(date_trunc('day', tpep_pickup_datetime)::TIMESTAMP, tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
  FROM kept WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
parts AS (SELECT midnight, greatest(p, midnight) AS b, least(d, midnight + INTERVAL 1 DAY) AS e FROM days),
changes AS (
  SELECT midnight, b AS changed_at, 1 AS change FROM parts
  UNION ALL
  SELECT midnight, e, -1 FROM parts
),
running AS (
  SELECT midnight, changed_at, sum(change) OVER (PARTITION BY midnight ORDER BY changed_at) AS under_way FROM changes
),
peaks AS (SELECT midnight, max(under_way) AS peak_trips FROM running GROUP BY midnight),
averages AS (SELECT midnight, sum(epoch_us(e) - epoch_us(b)) / 86400e6 AS avg_trips FROM parts GROUP BY midnight)
SELECT CAST(midnight AS DATE) AS service_date, peak_trips, min(changed_at) AS peak_at, any_value(avg_trips) AS avg_trips
FROM running JOIN peaks USING (midnight) JOIN averages USING (midnight)
WHERE under_way = peak_trips
GROUP BY midnight, peak_trips
