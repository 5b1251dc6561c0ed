-- Rows that name another month than their folder.
SELECT batch_month, report_month,
       CASE WHEN regexp_full_match(batch_month, '\d{4}-\d{2}') AND regexp_full_match(report_month, '\d{4}-\d{2}')
                 AND least(batch_month, report_month) >= '0001'
            THEN date_diff('month', TRY_CAST(report_month || '-01' AS DATE), TRY_CAST(batch_month || '-01' AS DATE))
       END::INTEGER AS months_back,
       count(DISTINCT source_file) AS file_count, count(*) AS raw_rows,
       count(*) FILTER (errors = 0) AS clean_rows, sum(if(errors = 0, value, 0)) AS accepted_value
FROM scored_rows
WHERE report_month <> batch_month AND NOT regexp_full_match(report_month, '[\t-\r\x{85}\pZ]*')
GROUP BY batch_month, report_month
