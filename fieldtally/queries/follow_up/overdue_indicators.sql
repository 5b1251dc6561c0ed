-- Months that close an indicator's reporting period, by the edition then in force, without an accepted row for it.
WITH due AS (
    SELECT indicator_code, first_day AS due_day,
           regexp_replace(owner, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS owner,
           CASE lower(regexp_replace(frequency, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
               WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'annual' THEN 12 END AS period_months
    FROM (
        SELECT first_day,
               (SELECT max(issued_on) FROM registry_editions WHERE issued_on <= last_day(first_day)) AS issued_on
        FROM real_batch_months
    ) JOIN edition_listings USING (issued_on)
), reported AS (
    SELECT indicator_code, first_day FROM national_summary JOIN real_batch_months ON report_month = batch_month
), sent AS (
    SELECT DISTINCT indicator_code AS code, first_day AS sent_day
    FROM submission_rows JOIN real_batch_months AS m ON report_month = m.batch_month
)
SELECT due.indicator_code, strftime(due_day, '%Y-%m') AS due_month, owner, period_months,
       strftime(first_day, '%Y-%m') AS last_reported,
       CASE WHEN EXISTS (
           FROM sent
           WHERE code = due.indicator_code AND sent_day <= due_day AND sent_day + to_months(period_months) > due_day
       ) THEN 'all_rejected' ELSE 'not_reported' END AS status
FROM due ASOF LEFT JOIN reported ON due.indicator_code = reported.indicator_code AND due_day >= first_day
WHERE month(due_day) % period_months = 0 AND coalesce(first_day + to_months(period_months) <= due_day, true)
