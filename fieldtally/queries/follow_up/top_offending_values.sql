-- The twenty submitted texts per field that fail validation most often.
WITH offenders AS (
    SELECT field, batch_month, source_file,
           CASE rule_no WHEN 5 THEN given.indicator_code WHEN 6 THEN value WHEN 9 THEN region
                        WHEN 10 THEN submitted_on END AS cell_text
    FROM dq_exceptions JOIN submission_rows AS given USING (batch_month, source_file, row_idx)
)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, cell_text)::INTEGER AS rank_no,
       cell_text, count(*) AS row_count, count(DISTINCT (batch_month, source_file)) AS file_count
FROM offenders
WHERE cell_text IS NOT NULL
GROUP BY field, cell_text
QUALIFY rank_no <= 20
