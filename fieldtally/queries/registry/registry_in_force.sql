-- The current registry, with NaN as null.
SELECT * REPLACE (nullif(baseline, 'NaN') AS baseline, nullif(target, 'NaN') AS target)
FROM indicator_registry
