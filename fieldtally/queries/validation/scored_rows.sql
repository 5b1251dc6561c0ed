-- Each standardized row with its numbers of errors and warnings.
SELECT s.*, coalesce(e.errors, 0) AS errors, coalesce(e.warnings, 0) AS warnings,
       coalesce(e.is_duplicate, false) AS is_duplicate, coalesce(e.is_outlier, false) AS is_outlier
FROM standardize_submissions AS s LEFT JOIN (
    SELECT batch_month, source_file, row_idx,
           count(*) FILTER (severity = 'error') AS errors, count(*) FILTER (severity = 'warning') AS warnings,
           bool_or(rule_no = 11) AS is_duplicate, bool_or(rule_no = 12) AS is_outlier
    FROM dq_exceptions
    GROUP BY ALL
) AS e USING (batch_month, source_file, row_idx)
