-- Completeness and the most frequent text of each submitted column, per month folder.
WITH texts AS (
    SELECT batch_month, field, text, count(*) AS n
    FROM submission_rows UNPIVOT INCLUDE NULLS (
        text FOR field IN (report_month, team, indicator_code, region, gender, age_band, value, submitted_on)
    )
    GROUP BY ALL
)
SELECT batch_month, field,
       sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_cells,
       coalesce(sum(n) FILTER (regexp_full_match(text, '[\t-\r\x{85}\pZ]*')), 0)::BIGINT AS blank_cells,
       count(text) AS distinct_texts,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_text,
       max(n) FILTER (text IS NOT NULL) AS top_count
FROM texts
GROUP BY ALL
