WITH c AS (SELECT DISTINCT * FROM source_catalog),
l AS (
  SELECT file_name, arg_max(period, checked_at) AS period, arg_max(http_status, checked_at) AS latest_status,
         max(checked_at) AS latest_checked_at, count(DISTINCT checked_at) AS checks
  FROM c GROUP BY 1
)
SELECT l.*, l.file_name IN (SELECT file_name FROM landed_files) AS landed FROM l
