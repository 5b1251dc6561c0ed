-- What each corrected file changed against its first version.
WITH versions AS (
    SELECT *, 0 AS revision FROM standardize_submissions SEMI JOIN resubmission_rows USING (batch_month, source_file)
    UNION ALL BY NAME
    SELECT * FROM latest_revisions
), compared AS (
    SELECT batch_month, source_file, report_month, team, indicator_code, region, gender, age_band,
           count(*) FILTER (revision = 0) AS old_rows, count(*) FILTER (revision > 0) AS new_rows,
           sum(value) FILTER (revision = 0) AS old_value, sum(value) FILTER (revision > 0) AS new_value
    FROM versions
    GROUP BY ALL
)
SELECT batch_month, source_file, report_month, team, indicator_code, region, gender, age_band,
       CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows, old_value, new_value
FROM compared
WHERE old_rows <> new_rows OR coalesce(abs(old_value - new_value) > 0.000001, old_value IS DISTINCT FROM new_value)
