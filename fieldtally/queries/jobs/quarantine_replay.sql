-- Each row whose code was repaired, with the rules that it fails afterwards and its value if it is accepted.
-- With aligned_rows as submission_rows.
SELECT batch_month, source_file, row_idx, a.report_month, original_code, a.indicator_code,
       coalesce(failed_rules, []) AS failed_rules, c.value AS recovered_value
FROM aligned_rows AS a
LEFT JOIN failed_rule_lists USING (batch_month, source_file, row_idx)
LEFT JOIN clean_submissions AS c USING (batch_month, source_file, row_idx)
WHERE original_code IS NOT NULL
