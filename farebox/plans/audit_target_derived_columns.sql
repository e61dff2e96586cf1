WITH w AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) / 60.0 AS d
  FROM warehouse_trips
)
SELECT year, month, count(*) AS rows,
       CAST(sum(CASE WHEN
            (CASE WHEN trip_duration_minutes IS NULL OR d IS NULL THEN NOT (trip_duration_minutes IS NULL AND d IS NULL)
                  ELSE abs(trip_duration_minutes - d) > 1e-9 * greatest(abs(trip_duration_minutes), abs(d)) END)
            OR year IS DISTINCT FROM CAST(year(tpep_pickup_datetime) AS INTEGER)
            OR month IS DISTINCT FROM CAST(month(tpep_pickup_datetime) AS INTEGER)
            OR day_of_week IS DISTINCT FROM CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER)
            OR day_name IS DISTINCT FROM dayname(tpep_pickup_datetime)
            OR month_name IS DISTINCT FROM monthname(tpep_pickup_datetime)
            OR quarter IS DISTINCT FROM CAST(quarter(tpep_pickup_datetime) AS INTEGER)
            THEN 1 ELSE 0 END) AS BIGINT) AS mismatched_rows,
       CAST(sum(CASE WHEN coalesce(tpep_pickup_datetime >= make_date(year, month, 1)
                     AND tpep_pickup_datetime < make_date(year, month, 1) + INTERVAL 1 MONTH, false) THEN 0 ELSE 1 END) AS BIGINT) AS outside_month_rows
FROM w GROUP BY 1, 2
