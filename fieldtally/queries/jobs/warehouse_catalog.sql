-- The rows of each published table and view, per reporting month.
SELECT object_name, report_month, if(prefix(object_name, 'vw_'), 'view', 'table') AS object_kind, count(*) AS row_count
FROM (
    SELECT 'raw_submissions' AS object_name, report_month FROM submission_rows
    UNION ALL SELECT 'clean_submissions', report_month FROM clean_submissions
    UNION ALL SELECT 'dq_exceptions', report_month FROM dq_exceptions
    UNION ALL SELECT 'gold_indicator_mart', report_month FROM gold_indicator_mart
    UNION ALL SELECT 'vw_indicator_summary_national', report_month FROM national_summary
    UNION ALL SELECT 'vw_indicator_trend_national', report_month FROM national_trend
    UNION ALL SELECT 'vw_dq_exceptions_monthly', report_month FROM dq_monthly_counts
    UNION ALL SELECT 'vw_late_reporting_flags', report_month FROM late_reporting_flags
)
GROUP BY object_name, report_month
UNION ALL
SELECT 'dim_indicator_registry', NULL, 'table', count(*) FROM indicator_registry
