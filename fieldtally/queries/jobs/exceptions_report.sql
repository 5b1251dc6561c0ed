-- The records of each month's report in their order, without the run time.
SELECT batch_month, row_number() OVER (PARTITION BY batch_month ORDER BY source_file, rule_no, row_idx) AS line_no,
       nullif(report_month, '') AS report_month, nullif(team, '') AS team, nullif(indicator_code, '') AS indicator_code,
       field, issue, severity, nullif(source_file, '') AS source_file, row_idx::VARCHAR AS row_ref
FROM dq_exceptions
