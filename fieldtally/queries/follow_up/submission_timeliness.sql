-- Days from the end of the reporting month to the submission date, per month and team.
WITH lags AS (
    SELECT report_month, team,
           CASE WHEN regexp_full_match(submitted_on, '\d{4}-\d{2}-\d{2}') AND submitted_on >= '0001'
                THEN TRY_CAST(submitted_on AS DATE) - last_day(TRY_CAST(report_month || '-01' AS DATE)) END AS days
    FROM standardize_submissions
    WHERE regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])') AND report_month >= '0001'
)
SELECT report_month, team, count(days) AS dated_rows, count(*) - count(days) AS undated_rows,
       median(days)::DOUBLE AS median_lag_days, max(days)::INTEGER AS max_lag_days
FROM lags
GROUP BY ALL
