-- The outlier rule, repeated on what it leaves of each file.
WITH RECURSIVE passes AS (
    SELECT batch_month, source_file, row_idx, value, 1 AS round_no, upper_bound
    FROM standardize_submissions JOIN dq_outlier_bounds USING (batch_month, source_file)
    WHERE value IS NOT NULL AND n > 10
    UNION ALL
    SELECT batch_month, source_file, row_idx, value, round_no + 1,
           4 * quantile_cont(value, 0.75) OVER file - 3 * quantile_cont(value, 0.25) OVER file
    FROM (
        SELECT * FROM passes
        QUALIFY value <= upper_bound AND max(value) OVER (PARTITION BY batch_month, source_file) > upper_bound
    )
    WINDOW file AS (PARTITION BY batch_month, source_file)
    QUALIFY count(*) OVER file > 10
)
SELECT * FROM passes WHERE value > upper_bound
