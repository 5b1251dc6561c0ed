-- One row per edition and code: the code's first line there.
SELECT * REPLACE (nullif(baseline, 'NaN') AS baseline, nullif(target, 'NaN') AS target),
       issued_on = (SELECT max(issued_on) FROM registry_editions) AS is_newest
FROM registry_editions
WHERE indicator_code IS NOT NULL
QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY issued_on, indicator_code)
