-- The standardized rows of each resubmitted file's highest revision.
SELECT DISTINCT batch_month, source_file, row_idx, revision, report_month, team, indicator_code,
       CASE WHEN trimmed IN ('NORTH', 'Nrth') THEN 'North' ELSE trimmed END AS region,
       gender, age_band,
       CASE WHEN number = 0 THEN 0 WHEN isfinite(number) THEN number END AS value,
       replace(submitted_on, '/', '-') AS submitted_on
FROM (
    SELECT *, regexp_replace(region, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           TRY_CAST(regexp_extract(value, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)
                    AS DOUBLE) AS number
    FROM resubmission_rows
    QUALIFY revision = max(revision) OVER (PARTITION BY batch_month, source_file)
)
