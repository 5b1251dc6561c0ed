-- Rule 12: the value lies above its file's bound.
SELECT batch_month, source_file, row_idx, report_month, team, indicator_code, 'value' AS field,
       'Potential outlier value: ' || if(all_whole, printf('%.0f', value), value::VARCHAR)
           || ' (upper bound ~ ' || (round_even(upper_bound * 100, 0) / 100)::VARCHAR || ')' AS issue,
       'warning' AS severity, value, upper_bound
FROM (
    SELECT *, bool_and(coalesce(value = floor(value), false)) OVER (PARTITION BY batch_month, source_file) AS all_whole
    FROM standardize_submissions
) JOIN dq_outlier_bounds USING (batch_month, source_file)
WHERE value > upper_bound
