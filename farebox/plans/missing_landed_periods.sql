WITH p AS (
  SELECT DISTINCT CAST(strptime(substr(file_name, 17, 7), '%Y-%m') AS DATE) AS period FROM landed_files
  WHERE regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
),
s AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM p)
SELECT period FROM s WHERE period NOT IN (SELECT period FROM p)
