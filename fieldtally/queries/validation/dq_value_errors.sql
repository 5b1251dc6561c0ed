-- Rules 6 and 7: the value is not a number, or is negative.
SELECT batch_month, source_file, row_idx, if(s.value IS NULL, 6, 7) AS rule_no,
       s.report_month, s.team, s.indicator_code, 'value' AS field,
       if(s.value IS NULL, 'Value is not numeric', 'Negative values not allowed') AS issue,
       'error' AS severity, given.value AS value_text
FROM standardize_submissions AS s JOIN submission_rows AS given USING (batch_month, source_file, row_idx)
WHERE s.value IS NULL OR s.value < 0
