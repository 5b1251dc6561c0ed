-- The rows that the newest edition would newly accept or reject.
WITH compared AS (
    SELECT *, indicator_code IN (SELECT indicator_code FROM indicator_registry) AS in_old,
              indicator_code IN (SELECT indicator_code FROM edition_listings WHERE is_newest) AS in_new
    FROM standardize_submissions ANTI JOIN dq_required_fields USING (batch_month, source_file, row_idx)
    WHERE value >= 0
)
SELECT batch_month, indicator_code, if(in_new, 'gained', 'lost') AS effect,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count, sum(value) AS total_value
FROM compared
WHERE in_old <> in_new
GROUP BY ALL
