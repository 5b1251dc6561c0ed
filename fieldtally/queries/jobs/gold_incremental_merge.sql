-- The difference between the mart of the first load and a full rebuild from the current files.
WITH accepted AS (
    SELECT *, value AS before FROM clean_submissions
    UNION ALL BY NAME
    SELECT *, value AS after FROM clean_submissions ANTI JOIN resubmission_rows USING (batch_month, source_file)
    UNION ALL BY NAME
    SELECT *, value AS after FROM latest_revision_failures WHERE NOT list_has_any(failed_rules, range(1, 8))
), compared AS (
    SELECT report_month, indicator_code, region, gender, age_band, sum(before) AS old_value, sum(after) AS new_value
    FROM accepted
    GROUP BY ALL
)
SELECT report_month, indicator_code, region, gender, age_band,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       old_value, new_value, round(new_value * 10000 / nullif(target, 0)) / 10000 AS new_progress
FROM compared JOIN registry_in_force USING (indicator_code)
WHERE coalesce(abs(new_value - old_value) > 0.000001, true)
