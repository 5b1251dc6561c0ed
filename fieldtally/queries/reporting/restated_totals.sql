-- National totals that several folders add to, after each of those folders.
WITH loads AS (
    SELECT report_month, indicator_code, batch_month, sum(value) AS added_value FROM clean_submissions GROUP BY ALL
)
SELECT report_month, indicator_code, this.batch_month, this.added_value,
       sum(other.added_value) FILTER (other.batch_month <= this.batch_month) AS actual_value,
       round(actual_value * 10000 / nullif(target, 0)) / 10000 AS progress_to_target
FROM loads AS this JOIN loads AS other USING (report_month, indicator_code)
JOIN registry_in_force USING (indicator_code)
GROUP BY report_month, indicator_code, this.batch_month, this.added_value, target
HAVING count(*) > 1
