-- Accepted rows that lack a breakdown which their indicator requires.
WITH required AS (
    SELECT DISTINCT indicator_code,
           regexp_replace(unnest(string_split(disagg_required, ',')), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               AS breakdown
    FROM indicator_registry
), checked AS (
    SELECT *, regexp_full_match(
                  coalesce(CASE breakdown WHEN 'region' THEN region WHEN 'gender' THEN gender ELSE age_band END, ''),
                  '[\t-\r\x{85}\pZ]*'
              ) AS missing
    FROM clean_submissions JOIN required USING (indicator_code)
    WHERE breakdown IN ('region', 'gender', 'age_band')
)
SELECT report_month, indicator_code, breakdown, count(*) AS row_count, count(*) FILTER (missing) AS missing_rows,
       sum(if(missing, value, 0)) AS missing_value, count(DISTINCT team) FILTER (missing) AS teams_missing,
       1 - missing_rows / row_count AS compliance
FROM checked
GROUP BY report_month, indicator_code, breakdown
