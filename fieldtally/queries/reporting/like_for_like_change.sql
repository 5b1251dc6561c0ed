-- The change in each national total between two months in a row, by teams that went on, joined or left.
WITH teams AS (
    SELECT first_day, indicator_code, team, sum(value) AS value
    FROM clean_submissions JOIN real_batch_months AS m ON report_month = m.batch_month
    GROUP BY ALL
), compared AS (
    SELECT first_day, indicator_code, earlier.value AS earlier, later.value AS later
    FROM teams AS later FULL JOIN (
        SELECT * REPLACE ((first_day + INTERVAL 1 MONTH)::DATE AS first_day) FROM teams
    ) AS earlier USING (first_day, indicator_code, team)
)
SELECT strftime(first_day, '%Y-%m') AS report_month, indicator_code,
       count(later - earlier) AS continuing_teams,
       count(*) - count(earlier) AS joined_teams,
       count(*) - count(later) AS left_teams,
       coalesce(sum(earlier), 0) AS previous_value,
       coalesce(sum(later - earlier), 0) AS continuing_change,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS joined_value,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) AS left_value,
       coalesce(sum(later), 0) AS actual_value
FROM compared
WHERE first_day IN (SELECT first_day FROM real_batch_months)
  AND (first_day - INTERVAL 1 MONTH)::DATE IN (SELECT first_day FROM real_batch_months)
GROUP BY ALL
