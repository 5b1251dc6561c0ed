-- Sheet rows under the eight standard columns.
WITH cells AS (
    SELECT batch_month, source_file, row_idx, position, cells[position] AS cell,
           regexp_replace(headers[position], '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS header
    FROM (SELECT *, generate_subscripts(headers, 1) AS position FROM sheet_rows)
), chosen AS (
    SELECT batch_month, source_file, row_idx, name, first(cell ORDER BY is_alias, position) AS cell
    FROM cells JOIN standard_headers USING (header)
    WHERE cell IS NOT NULL
    GROUP BY ALL
)
SELECT batch_month, source_file, row_idx,
       max(cell) FILTER (name = 'report_month') AS report_month,
       max(cell) FILTER (name = 'team') AS team,
       max(cell) FILTER (name = 'indicator_code') AS indicator_code,
       max(cell) FILTER (name = 'region') AS region,
       max(cell) FILTER (name = 'gender') AS gender,
       max(cell) FILTER (name = 'age_band') AS age_band,
       max(cell) FILTER (name = 'value') AS value,
       max(cell) FILTER (name = 'submitted_on') AS submitted_on
FROM sheet_rows LEFT JOIN chosen USING (batch_month, source_file, row_idx)
GROUP BY ALL
