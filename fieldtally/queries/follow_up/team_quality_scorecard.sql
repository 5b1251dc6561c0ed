-- Each team's data quality per month folder, the worst first.
SELECT *, faultless_rows / raw_rows AS faultless_share,
       rank() OVER (PARTITION BY batch_month ORDER BY faultless_rows / raw_rows)::INTEGER AS rank_no
FROM (
    SELECT batch_month, team, count(DISTINCT source_file) AS files_sent, count(*) AS raw_rows,
           count(*) FILTER (errors > 0) AS rejected_rows,
           count(*) FILTER (errors = 0 AND warnings > 0) AS warned_rows,
           count(*) FILTER (errors + warnings = 0) AS faultless_rows,
           sum(errors)::BIGINT AS errors, sum(warnings)::BIGINT AS warnings
    FROM scored_rows
    GROUP BY batch_month, team
)
