WITH p AS (SELECT DISTINCT period FROM source_catalog WHERE period IS NOT NULL)
SELECT period, 'yellow_tripdata_' || strftime(period, '%Y-%m') || '.parquet' AS file_name,
       ('yellow_tripdata_' || strftime(period, '%Y-%m') || '.parquet') IN (SELECT file_name FROM landed_files) AS landed
FROM p
