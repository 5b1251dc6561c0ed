-- Exceptions per corrected file and rule, before and after.
WITH versions AS (
    SELECT batch_month, source_file, rule_no, false AS corrected
    FROM dq_exceptions SEMI JOIN resubmission_rows USING (batch_month, source_file)
    UNION ALL
    SELECT batch_month, source_file, unnest(failed_rules)::INTEGER, true
    FROM latest_revision_failures SEMI JOIN submission_rows USING (batch_month, source_file)
)
SELECT batch_month, source_file, rule_no,
       count(*) FILTER (NOT corrected) AS exceptions_before, count(*) FILTER (corrected) AS exceptions_after,
       CASE WHEN exceptions_after = 0 THEN 'resolved'
            WHEN exceptions_before = 0 THEN 'new'
            ELSE ['fewer', 'same', 'more'][2 + sign(exceptions_after - exceptions_before)] END AS outcome
FROM versions
GROUP BY batch_month, source_file, rule_no
