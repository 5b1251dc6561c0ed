-- Each row of the latest revisions with the numbers of the rules it fails.
SELECT *, [rule_no FOR rule_no IN range(1, 13) IF fails[rule_no]] AS failed_rules
FROM (
    SELECT *, [
        regexp_full_match(coalesce(report_month, ''), '[\t-\r\x{85}\pZ]*'),
        regexp_full_match(coalesce(team, ''), '[\t-\r\x{85}\pZ]*'),
        regexp_full_match(coalesce(indicator_code, ''), '[\t-\r\x{85}\pZ]*'),
        value IS NULL,
        indicator_code IS NULL OR indicator_code NOT IN (SELECT indicator_code FROM indicator_registry),
        value IS NULL,
        value < 0,
        coalesce(region, '') = '',
        region NOT IN ('', 'North', 'South', 'East', 'West'),
        NOT regexp_full_match(coalesce(submitted_on, ''), '\d{4}-\d{2}-\d{2}'),
        row_idx > min(row_idx) OVER same_key,
        count(value) OVER file > 10
            AND value > 4 * quantile_cont(value, 0.75) OVER file - 3 * quantile_cont(value, 0.25) OVER file
    ] AS fails
    FROM latest_revisions
    WINDOW file AS (PARTITION BY batch_month, source_file),
           same_key AS (
               PARTITION BY batch_month, source_file, report_month, team, indicator_code, region, gender, age_band
           )
)
