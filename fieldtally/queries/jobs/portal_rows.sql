-- The portal's table under the standard columns, with each line's position in its file.
SELECT batch_month, source_file,
       row_number() OVER (PARTITION BY batch_month, source_file ORDER BY entry_id) - 1 AS row_idx,
       month AS report_month, team, indicator AS indicator_code, region, gender, age_group AS age_band,
       coalesce(value, reported_value) AS value, submission_date AS submitted_on
FROM portal_feed
