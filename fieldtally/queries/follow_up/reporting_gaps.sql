-- Runs of months without a row from a team that had started to report.
WITH present AS (
    SELECT DISTINCT team, first_day
    FROM submission_rows JOIN real_batch_months USING (batch_month)
    WHERE NOT regexp_full_match(team, '[\t-\r\x{85}\pZ]*')
), absent AS (
    SELECT team, unnest(generate_series(min(first_day), (SELECT max(first_day) FROM present), INTERVAL 1 MONTH))::DATE
                     AS first_day
    FROM present
    GROUP BY team
    EXCEPT SELECT * FROM present
), runs AS (
    SELECT *, year(first_day) * 12 + month(first_day) - row_number() OVER (PARTITION BY team ORDER BY first_day) AS run
    FROM absent
)
SELECT team, strftime(min(first_day), '%Y-%m') AS gap_start, strftime(max(first_day), '%Y-%m') AS gap_end,
       count(*)::INTEGER AS months_missed, max(first_day) = (SELECT max(first_day) FROM present) AS still_silent
FROM runs
GROUP BY team, run
