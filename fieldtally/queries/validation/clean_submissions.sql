-- The accepted rows, without their load time.
SELECT *
FROM standardize_submissions SEMI JOIN indicator_registry USING (indicator_code)
WHERE value >= 0
  AND NOT regexp_full_match(report_month, '[\t-\r\x{85}\pZ]*')
  AND NOT regexp_full_match(team, '[\t-\r\x{85}\pZ]*')
  AND NOT regexp_full_match(indicator_code, '[\t-\r\x{85}\pZ]*')
