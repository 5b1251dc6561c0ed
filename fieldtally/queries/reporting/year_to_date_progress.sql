-- Each registered indicator's totals through the year.
WITH grid AS (
    SELECT indicator_code, target,
           unnest((SELECT list({report_month: batch_month, first_day: first_day}) FROM real_batch_months),
                  recursive := true)
    FROM registry_in_force
), series AS (
    SELECT grid.*, coalesce(actual_value, 0) AS actual_value
    FROM grid LEFT JOIN national_summary USING (report_month, indicator_code)
)
SELECT s.indicator_code, s.report_month, s.actual_value, s.actual_value - before.actual_value AS monthly_change,
       sum(s.actual_value) OVER (PARTITION BY s.indicator_code, year(s.first_day) ORDER BY s.first_day) AS ytd_value,
       round(ytd_value * 10000 / nullif(s.target, 0)) / 10000 AS ytd_progress
FROM series AS s LEFT JOIN series AS before
  ON before.indicator_code = s.indicator_code AND before.first_day = s.first_day - INTERVAL 1 MONTH
