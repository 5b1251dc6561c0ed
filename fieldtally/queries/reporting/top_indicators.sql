-- The six indicators with the most progress in each month.
SELECT report_month,
       row_number() OVER (
           PARTITION BY report_month ORDER BY progress_to_target DESC NULLS LAST, indicator_code
       )::INTEGER AS rank_no,
       indicator_code, indicator_name, actual_value, target, progress_to_target
FROM national_summary
QUALIFY rank_no <= 6
