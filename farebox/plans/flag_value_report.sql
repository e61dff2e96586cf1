WITH f AS (SELECT store_and_fwd_flag AS v FROM trip_records UNION ALL SELECT store_and_fwd_flag FROM legacy_trip_records)
SELECT v AS flag_value, count(*) AS rows, CAST(length(v) AS INTEGER) AS char_length,
       CASE WHEN v IS NULL THEN NULL ELSE v IN ('Y', 'N') END AS valid,
       v IS NULL OR length(v) <= 1 AS fits_target
FROM f GROUP BY v
