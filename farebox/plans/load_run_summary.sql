WITH r AS (SELECT DISTINCT ON (run_id) * FROM load_runs),
g AS (
  SELECT period, count(DISTINCT run_id) AS attempts, CAST(sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_attempts,
         arg_max({'s': status, 'f': finished_at}, (started_at, run_id)) AS last, max(started_at) AS last_started_at,
         bool_or(status = 'succeeded') AS ever_succeeded
  FROM r GROUP BY 1
)
SELECT period, attempts, failed_attempts, last.s AS last_status, last_started_at, last.f AS last_finished_at, ever_succeeded FROM g
