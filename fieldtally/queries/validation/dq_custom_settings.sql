-- Validation with more region fixes, a fifth region, a tighter outlier bound and duplicates as errors.
WITH mended AS (
    SELECT * REPLACE (
        CASE region WHEN 'SOUTH' THEN 'South' WHEN 'EAST' THEN 'East' WHEN 'WEST' THEN 'West' ELSE region END AS region
    )
    FROM scored_rows
), checked AS (
    SELECT batch_month, value, errors AS default_errors,
           errors + (row_idx > min(row_idx) OVER same_key)::INTEGER AS row_errors,
           (coalesce(region, '') NOT IN ('North', 'South', 'East', 'West', 'Lakeside'))::INTEGER
           + (NOT regexp_full_match(coalesce(submitted_on, ''), '\d{4}-\d{2}-\d{2}'))::INTEGER
           + if(count(value) OVER file > 10
                AND value > 2.5 * quantile_cont(value, 0.75) OVER file - 1.5 * quantile_cont(value, 0.25) OVER file,
                1, 0) AS row_warnings
    FROM mended
    WINDOW file AS (PARTITION BY batch_month, source_file),
           same_key AS (
               PARTITION BY batch_month, source_file, report_month, team, indicator_code, region, gender, age_band
           )
)
SELECT batch_month, count(*) AS raw_rows,
       sum(row_errors)::BIGINT AS errors, sum(row_warnings)::BIGINT AS warnings,
       count(*) FILTER (row_errors = 0) AS clean_rows,
       coalesce(sum(value) FILTER (row_errors = 0), 0) AS accepted_value,
       count(*) FILTER (default_errors = 0) AS default_clean_rows
FROM checked
GROUP BY batch_month
