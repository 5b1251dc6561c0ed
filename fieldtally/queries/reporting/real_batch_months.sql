-- The month folders that are real months, with their first day.
SELECT DISTINCT batch_month, TRY_CAST(batch_month || '-01' AS DATE) AS first_day
FROM submission_rows
WHERE regexp_full_match(batch_month, '\d{4}-(0[1-9]|1[0-2])') AND batch_month >= '0001'
