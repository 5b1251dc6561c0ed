-- What an unbroken load of all months stores.
SELECT batch_month, count(DISTINCT source_file) AS files_loaded, count(*) AS raw_rows,
       count(*) FILTER (errors = 0) AS clean_rows, sum(errors + warnings)::BIGINT AS exceptions_logged,
       sum(if(errors = 0, value, 0)) AS accepted_value,
       (SELECT coalesce(sum(actual_value), 0) FROM gold_indicator_mart AS m WHERE m.report_month = batch_month)
           AS mart_value
FROM scored_rows
GROUP BY batch_month
