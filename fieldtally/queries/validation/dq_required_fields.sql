-- Rules 1 to 4: a required field is missing.
SELECT batch_month, source_file, row_idx, rule_no, report_month, team, indicator_code,
       ['report_month', 'team', 'indicator_code', 'value'][rule_no] AS field,
       'Missing required field' AS issue, 'error' AS severity
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS rule_no, unnest([report_month, team, indicator_code, value::VARCHAR]) AS cell
    FROM standardize_submissions
)
WHERE regexp_full_match(coalesce(cell, ''), '[\t-\r\x{85}\pZ]*')
