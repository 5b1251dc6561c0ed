-- The keys with two or more rows in one file.
SELECT batch_month, source_file, report_month, team, indicator_code, region, gender, age_band,
       min(row_idx) AS first_row_idx, max(row_idx) AS last_row_idx, count(*) - 1 AS duplicate_rows
FROM standardize_submissions
GROUP BY ALL
HAVING count(*) > 1
