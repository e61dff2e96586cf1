WITH p AS (
  SELECT DISTINCT CAST(strptime(substr(file_name, 17, 7), '%Y-%m') AS DATE) + INTERVAL 1 MONTH AS period FROM landed_files
  WHERE regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
)
SELECT CAST(period AS DATE) AS period, 'yellow_tripdata_' || strftime(period, '%Y-%m') || '.parquet' AS file_name,
       'https://trips.example.net/monthly/yellow_tripdata_' || strftime(period, '%Y-%m') || '.parquet' AS url
FROM p
