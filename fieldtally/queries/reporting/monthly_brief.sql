-- The lines of the brief of each month that has a folder.
WITH lines(report_month, section, line_no, line) AS (
    SELECT report_month, 'intake', 1, 'Teams reporting: ' || teams_reporting || ' | Files received: ' || files_received
    FROM intake_summary
    UNION ALL
    SELECT report_month, 'intake', 2, 'Rows loaded — Raw: ' || raw_rows || ' | Clean: ' || clean_rows
    FROM intake_summary
    UNION ALL
    SELECT report_month, 'quality', row_number() OVER (PARTITION BY report_month ORDER BY severity)::INTEGER,
           coalesce(if(severity = 'error', 'Error: ', 'Warning: ') || n, 'No exceptions recorded for this month.')
    FROM intake_summary LEFT JOIN dq_monthly_counts USING (report_month)
    UNION ALL
    SELECT report_month, 'late_teams', rank_no, '- ' || coalesce(team, 'N/A') || ': ' || flagged_rows || ' rows flagged'
    FROM top_late_teams
    UNION ALL
    SELECT report_month, 'results', coalesce(rank_no, 1),
           coalesce(
               indicator_code || ' — ' || left(indicator_name, 52) || ' | Actual: ' || actual_value
                   || ' | Target: ' || coalesce(target::VARCHAR, 'N/A')
                   || ' | Progress: ' || coalesce(round(progress_to_target::DECIMAL(30, 4) * 100, 1) || '%', 'N/A'),
               'No summary rows available.'
           )
    FROM intake_summary LEFT JOIN top_indicators USING (report_month)
)
SELECT * FROM lines WHERE report_month IN (SELECT batch_month FROM submission_rows)
