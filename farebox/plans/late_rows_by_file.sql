WITH {{kept_trips}}
SELECT source_file, count(*) AS late_rows,
       date_diff('microsecond', min(tpep_pickup_datetime), min(file_period)::TIMESTAMP) / 3600000000.0 AS max_lateness_hours,
       CAST(sum(CASE WHEN tpep_pickup_datetime >= file_period - INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS BIGINT) AS from_previous_month
FROM named WHERE tpep_pickup_datetime < file_period
GROUP BY 1
