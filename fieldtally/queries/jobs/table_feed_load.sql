-- Each line of the portal's table, standardized, with the rules that it fails.
-- With portal_rows as submission_rows.
SELECT s.*, coalesce(failed_rules, []) AS failed_rules, coalesce(failed_rules[1] > 7, true) AS accepted
FROM standardize_submissions AS s LEFT JOIN failed_rule_lists USING (batch_month, source_file, row_idx)
