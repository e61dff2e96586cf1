WITH {{kept_trips}},
l AS (
  SELECT file_period AS period,
         CAST(sum(CASE WHEN tpep_pickup_datetime >= file_period AND tpep_pickup_datetime < file_period + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS BIGINT) AS landed_kept_rows
  FROM named WHERE file_period IS NOT NULL GROUP BY 1
),
t AS (SELECT make_date(year, month, 1) AS period, count(*) AS target_rows FROM warehouse_trips GROUP BY 1)
SELECT coalesce(l.period, t.period) AS period, l.landed_kept_rows, coalesce(t.target_rows, 0) AS target_rows,
       coalesce(t.target_rows, 0) - l.landed_kept_rows AS difference
FROM l FULL JOIN t ON l.period = t.period
