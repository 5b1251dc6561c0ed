-- The rules that each faulty row fails.
SELECT batch_month, source_file, row_idx, list(rule_no ORDER BY rule_no) AS failed_rules
FROM dq_exceptions
GROUP BY ALL
