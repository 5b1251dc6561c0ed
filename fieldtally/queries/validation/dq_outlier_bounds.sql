-- Each file's exact quartiles and outlier bound.
SELECT batch_month, source_file, count(value) AS n,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       CASE WHEN n > 10 THEN q3 + 3 * (q3 - q1) END AS upper_bound
FROM standardize_submissions
GROUP BY batch_month, source_file
