-- The rows with an error, as they were submitted.
SELECT batch_month, source_file, row_idx, report_month, team, indicator_code,
       region, gender, age_band, value, submitted_on, error_rules
FROM submission_rows JOIN (
    SELECT batch_month, source_file, row_idx, list(rule_no ORDER BY rule_no) AS error_rules
    FROM dq_exceptions
    WHERE severity = 'error'
    GROUP BY ALL
) USING (batch_month, source_file, row_idx)
