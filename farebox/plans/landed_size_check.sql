WITH f AS (
  SELECT file_name, size_bytes FROM landed_files
  WHERE regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
),
a AS (SELECT file_name, arg_max(content_length, checked_at) AS announced_bytes FROM source_catalog WHERE http_status = 200 GROUP BY 1)
SELECT f.file_name, f.size_bytes, a.announced_bytes,
       CASE WHEN a.announced_bytes IS NULL THEN 'unknown' WHEN a.announced_bytes = f.size_bytes THEN 'match' ELSE 'mismatch' END AS status
FROM f LEFT JOIN a ON a.file_name = f.file_name
