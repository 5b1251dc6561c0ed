-- The national summary without baselines.
SELECT * EXCLUDE (baseline) FROM national_summary
