-- The size and the control total of each dashboard dataset.
SELECT dataset, column_count, row_count, coalesce(measure_total, 0)::DOUBLE AS measure_total
FROM (
    SELECT 'gold_indicator_mart', 9, count(*), sum(actual_value) FROM gold_indicator_mart
    UNION ALL SELECT 'vw_indicator_summary_national', 7, count(*), sum(actual_value) FROM national_summary
    UNION ALL SELECT 'vw_indicator_trend_national', 6, count(*), sum(actual_value) FROM national_trend
    UNION ALL SELECT 'dq_exceptions', 10, count(*), sum(row_idx) FROM dq_exceptions
    UNION ALL SELECT 'dq_exceptions_monthly', 3, count(*), sum(n) FROM dq_monthly_counts
    UNION ALL SELECT 'dim_indicator_registry', 10, count(*), sum(target) FROM registry_in_force
    UNION ALL SELECT 'late_reporting_flags', 3, count(*), sum(flagged_rows) FROM late_reporting_flags
) AS totals(dataset, column_count, row_count, measure_total)
