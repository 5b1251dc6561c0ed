-- How each file's header line differs from the standard one.
WITH files AS (
    SELECT batch_month, source_file, arg_min(headers, row_idx) AS headers, count(*) AS row_count
    FROM sheet_rows
    GROUP BY ALL
), matched AS (
    SELECT *, count(*) OVER (PARTITION BY batch_month, source_file, name) AS givers
    FROM (
        SELECT batch_month, source_file,
               regexp_replace(unnest(headers), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS header
        FROM files
    ) LEFT JOIN standard_headers USING (header)
    WHERE header IS NOT NULL
), found AS (
    SELECT batch_month, source_file,
           list(DISTINCT header) FILTER (is_alias) AS aliases,
           list(DISTINCT name) FILTER (name IS NOT NULL) AS present,
           list(DISTINCT header) FILTER (name IS NULL) AS dropped,
           list(DISTINCT name) FILTER (name IS NOT NULL AND givers > 1) AS doubled
    FROM matched
    GROUP BY ALL
)
SELECT batch_month, source_file,
       list_sort(coalesce(aliases, [])) AS aliases_used,
       list_sort([name FOR name IN names IF NOT list_contains(coalesce(present, []), name)]) AS missing_columns,
       list_sort(coalesce(dropped, [])) AS dropped_headers,
       list_sort(coalesce(doubled, [])) AS doubled_columns,
       row_count,
       list_has_any(missing_columns, ['report_month', 'team', 'indicator_code', 'value']) AS rejects_all
FROM (SELECT *, (SELECT list(DISTINCT name) FROM standard_headers) AS names FROM files)
LEFT JOIN found USING (batch_month, source_file)
