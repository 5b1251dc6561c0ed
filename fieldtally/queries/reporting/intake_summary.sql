-- Teams, files and rows for each month that has a folder or is reported on.
WITH months AS (
    SELECT report_month FROM submission_rows WHERE report_month IS NOT NULL
    UNION SELECT batch_month FROM submission_rows
), accepted AS (
    SELECT report_month, count(*) AS n FROM clean_submissions GROUP BY ALL
)
SELECT report_month, count(DISTINCT team) AS teams_reporting, count(DISTINCT source_file) AS files_received,
       count(row_idx) AS raw_rows, coalesce(max(n), 0) AS clean_rows
FROM months LEFT JOIN submission_rows USING (report_month) LEFT JOIN accepted USING (report_month)
GROUP BY report_month
