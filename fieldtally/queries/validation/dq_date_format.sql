-- Rule 10: the submission date is missing or misshapen.
SELECT batch_month, source_file, row_idx, report_month, team, indicator_code,
       'submitted_on' AS field, 'Invalid date format (expected YYYY-MM-DD)' AS issue, 'warning' AS severity
FROM submission_rows
WHERE NOT regexp_full_match(coalesce(submitted_on, ''), '\d{4}[-/]\d{2}[-/]\d{2}')
