WITH p AS (
  SELECT file_name, CAST(strptime(substr(file_name, 17, 7), '%Y-%m') AS DATE) AS period FROM landed_files
  WHERE regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
)
SELECT min(period) AS first_period, max(period) AS last_period, arg_min(file_name, period) AS first_file,
       arg_max(file_name, period) AS last_file
FROM p
