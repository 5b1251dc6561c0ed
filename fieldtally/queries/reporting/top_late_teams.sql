-- The three teams with the most flagged rows in each month.
SELECT report_month,
       row_number() OVER (PARTITION BY report_month ORDER BY flagged_rows DESC, team NULLS LAST)::INTEGER AS rank_no,
       team, flagged_rows
FROM late_reporting_flags
WHERE report_month IS NOT NULL
QUALIFY rank_no <= 3
