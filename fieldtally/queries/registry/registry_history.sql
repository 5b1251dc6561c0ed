-- Runs of consecutive editions in which a code keeps its name, baseline and target.
WITH dates AS (
    SELECT issued_on, lead(issued_on) OVER (ORDER BY issued_on) AS replaced_on
    FROM (SELECT DISTINCT issued_on FROM registry_editions)
), starts AS (
    SELECT *, lag((replaced_on, indicator_name, baseline, target)) OVER (PARTITION BY indicator_code ORDER BY issued_on)
              IS DISTINCT FROM (issued_on, indicator_name, baseline, target) AS starts_run
    FROM edition_listings JOIN dates USING (issued_on)
), runs AS (
    SELECT *, sum(starts_run::INTEGER) OVER (PARTITION BY indicator_code ORDER BY issued_on) AS run FROM starts
)
SELECT indicator_code, min(issued_on) AS valid_from, last(replaced_on ORDER BY issued_on) AS valid_to,
       indicator_name, baseline, target
FROM runs
GROUP BY indicator_code, run, indicator_name, baseline, target
