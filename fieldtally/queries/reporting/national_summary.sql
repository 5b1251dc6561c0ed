-- Accepted values by month and indicator. Scaling before dividing keeps exact halves exact.
SELECT report_month, indicator_code, indicator_name, sum(value) AS actual_value, baseline, target,
       round(sum(value) * 10000 / nullif(target, 0)) / 10000 AS progress_to_target
FROM clean_submissions JOIN registry_in_force USING (indicator_code)
GROUP BY report_month, indicator_code, indicator_name, baseline, target
