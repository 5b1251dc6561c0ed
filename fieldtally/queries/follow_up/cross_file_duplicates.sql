-- Observations accepted from more than one file.
SELECT report_month, team, indicator_code, region, gender, age_band,
       count(DISTINCT (batch_month, source_file)) AS file_count, count(*) AS row_count,
       sum(value) AS total_value, min(value) AS min_value, max(value) AS max_value
FROM clean_submissions
GROUP BY ALL
HAVING file_count >= 2
