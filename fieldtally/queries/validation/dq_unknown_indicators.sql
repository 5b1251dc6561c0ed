-- Rule 5: the indicator code is not registered.
SELECT batch_month, source_file, row_idx, report_month, team, indicator_code,
       'indicator_code' AS field, 'Indicator code not found in registry' AS issue, 'error' AS severity
FROM submission_rows ANTI JOIN indicator_registry USING (indicator_code)
