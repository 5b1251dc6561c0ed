-- The lines of each edition that break the registry's key or lack a name.
WITH counted AS (
    SELECT *, nullif(count(indicator_code) OVER (PARTITION BY issued_on, indicator_code), 0) AS occurrences
    FROM registry_editions
)
SELECT issued_on, sheet_row, violation, indicator_code, occurrences
FROM (
    SELECT *, 'null_code' AS violation FROM counted WHERE indicator_code IS NULL
    UNION ALL SELECT *, 'null_name' FROM counted WHERE indicator_name IS NULL
    UNION ALL SELECT *, 'repeated_code' FROM counted WHERE occurrences > 1
)
