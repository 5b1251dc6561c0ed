-- What is stored for each file once the corrected ones have replaced their first versions.
WITH checked AS (
    SELECT batch_month, source_file, 0 AS revision, value, errors, warnings
    FROM scored_rows ANTI JOIN resubmission_rows USING (batch_month, source_file)
    UNION ALL
    SELECT batch_month, source_file, revision, value,
           len([n FOR n IN failed_rules IF n <= 7]), len([n FOR n IN failed_rules IF n > 7])
    FROM latest_revision_failures
)
SELECT batch_month, source_file, revision, count(*) AS raw_rows, count(*) FILTER (errors = 0) AS clean_rows,
       sum(errors)::BIGINT AS errors, sum(warnings)::BIGINT AS warnings, sum(if(errors = 0, value, 0)) AS accepted_value
FROM checked
GROUP BY batch_month, source_file, revision
