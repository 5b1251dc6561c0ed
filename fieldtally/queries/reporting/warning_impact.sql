-- National totals split into duplicates, outliers and the rest.
SELECT report_month, indicator_code, sum(value) AS actual_value,
       sum(if(is_duplicate, value, 0)) AS duplicate_value,
       sum(if(is_outlier AND NOT is_duplicate, value, 0)) AS outlier_value,
       sum(if(is_outlier OR is_duplicate, 0, value)) AS remaining_value,
       round(actual_value * 10000 / nullif(target, 0)) / 10000 AS progress_to_target,
       round(remaining_value * 10000 / nullif(target, 0)) / 10000 AS remaining_progress
FROM scored_rows JOIN registry_in_force USING (indicator_code)
WHERE errors = 0
GROUP BY report_month, indicator_code, target
