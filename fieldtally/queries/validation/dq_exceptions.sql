-- The exception log of all twelve rules, without its run time.
SELECT batch_month, source_file, row_idx, rule_no, report_month, team, indicator_code, field, issue, severity
FROM (
    SELECT * FROM dq_required_fields
    UNION ALL BY NAME SELECT *, 5 AS rule_no FROM dq_unknown_indicators
    UNION ALL BY NAME SELECT * FROM dq_value_errors
    UNION ALL BY NAME SELECT * FROM dq_region_warnings
    UNION ALL BY NAME SELECT *, 10 AS rule_no FROM dq_date_format
    UNION ALL BY NAME SELECT *, 11 AS rule_no FROM dq_duplicates
    UNION ALL BY NAME SELECT *, 12 AS rule_no FROM dq_outliers
)
