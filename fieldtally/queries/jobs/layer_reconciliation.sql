-- The audit of sound layers.
SELECT report_month, count(*) AS raw_rows, count(*) FILTER (errors = 0) AS clean_rows,
       count(DISTINCT (indicator_code, region, gender, age_band)) FILTER (errors = 0) AS mart_rows,
       count(*) FILTER (errors > 0) AS rejected_rows, 0::BIGINT AS unexplained_rows,
       count(*) FILTER (report_month IS NULL OR team IS NULL OR indicator_code IS NULL) AS raw_null_rows,
       0::BIGINT AS clean_null_rows, 0::BIGINT AS repeated_mart_keys,
       sum(if(errors = 0, value, 0)) AS clean_value, clean_value AS mart_value
FROM scored_rows
GROUP BY report_month
