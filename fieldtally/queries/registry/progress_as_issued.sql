-- Progress under the edition in force at the end of each month, and under the current registry.
WITH dated AS (
    SELECT *,
           (SELECT max(issued_on) FROM registry_editions WHERE strftime(issued_on, '%Y-%m') <= report_month)
               AS issued_on
    FROM national_summary
    WHERE regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])') AND report_month >= '0001'
)
SELECT report_month, indicator_code, actual_value, issued_on, e.target AS target_then, d.target AS target_now,
       round(actual_value * 10000 / nullif(e.target, 0)) / 10000 AS progress_then,
       progress_to_target AS progress_now
FROM dated AS d LEFT JOIN edition_listings AS e USING (issued_on, indicator_code)
