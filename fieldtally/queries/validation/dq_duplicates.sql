-- Rule 11: the key repeats an earlier row of the file.
SELECT batch_month, source_file, row_idx, report_month, team, indicator_code, 'record' AS field,
       'Duplicate record detected on keys: report_month, team, indicator_code, region, gender, age_band' AS issue,
       'warning' AS severity,
       min(row_idx) OVER (
           PARTITION BY batch_month, source_file, report_month, team, indicator_code, region, gender, age_band
       ) AS first_row_idx
FROM standardize_submissions
QUALIFY row_idx > first_row_idx
