WITH d AS (
  SELECT period, count(DISTINCT run_id) AS succeeded_runs FROM load_runs WHERE status = 'succeeded' GROUP BY 1 HAVING count(DISTINCT run_id) > 1
),
w AS (SELECT make_date(year, month, 1) AS period, * FROM warehouse_trips)
SELECT d.period, d.succeeded_runs,
       (SELECT count(*) FROM w WHERE w.period = d.period) AS target_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM w WHERE w.period = d.period)) AS distinct_target_rows
FROM d
