-- Rules 8 and 9: the region is missing, or not a valid one.
SELECT batch_month, source_file, row_idx, if(region <> '', 9, 8) AS rule_no,
       report_month, team, indicator_code, 'region' AS field,
       if(region <> '', 'Invalid region value: ' || region, 'Missing region (disaggregation incomplete)') AS issue,
       'warning' AS severity
FROM standardize_submissions
WHERE coalesce(region, '') NOT IN ('North', 'South', 'East', 'West')
