-- The teams behind each national total.
SELECT *, row_number() OVER ranked::INTEGER AS rank_no,
       team_value / nullif(sum(team_value) OVER everyone, 0) AS national_share,
       sum(team_value) OVER ranked / nullif(sum(team_value) OVER everyone, 0) AS running_share
FROM (SELECT report_month, indicator_code, team, sum(value) AS team_value FROM clean_submissions GROUP BY ALL)
WINDOW everyone AS (PARTITION BY report_month, indicator_code),
       ranked AS (PARTITION BY report_month, indicator_code ORDER BY team_value DESC, team)
