-- Monthly totals for every subset of the breakdowns.
SELECT *, actual_value / nullif(
              sum(actual_value) OVER (PARTITION BY report_month, indicator_code, by_region, by_gender, by_age_band), 0
          ) AS national_share
FROM (
    SELECT report_month, indicator_code,
           grouping(region) = 0 AS by_region, grouping(gender) = 0 AS by_gender, grouping(age_band) = 0 AS by_age_band,
           region, gender, age_band, sum(value) AS actual_value, count(DISTINCT team) AS teams_reporting
    FROM clean_submissions
    GROUP BY report_month, indicator_code, CUBE (region, gender, age_band)
)
