-- Rows with a missing or short submission date, per month and team.
SELECT report_month, team, count(*) AS flagged_rows
FROM submission_rows
WHERE coalesce(length(submitted_on), 0) < 10
GROUP BY ALL
