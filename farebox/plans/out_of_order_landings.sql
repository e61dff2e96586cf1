WITH f AS (
  SELECT file_name, landed_at, CAST(strptime(substr(file_name, 17, 7), '%Y-%m') AS DATE) AS period FROM landed_files
  WHERE regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
),
x AS (SELECT a.period, a.file_name, a.landed_at, (SELECT min(b.landed_at) FROM f b WHERE b.period > a.period) AS first_later_landed_at FROM f a)
SELECT * FROM x WHERE first_later_landed_at < landed_at
