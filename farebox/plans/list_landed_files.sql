SELECT file_name, size_bytes,
       CASE WHEN regexp_matches(file_name, '^yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
            THEN CAST(strptime(substr(file_name, 17, 7), '%Y-%m') AS DATE) END AS period
FROM landed_files
