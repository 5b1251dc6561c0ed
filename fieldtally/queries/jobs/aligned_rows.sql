-- The submitted rows, in which a code that spells exactly one registered code differently has become that code.
WITH forms AS (
    SELECT indicator_code, translate(regexp_replace(indicator_code, '[\t-\r\x{85}\pZ_-]', '', 'g'),
                                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT indicator_code FROM submission_rows UNION SELECT indicator_code FROM indicator_registry)
), meant AS (
    SELECT indicator_code, registered_code
    FROM forms JOIN (
        SELECT plain, min(indicator_code) AS registered_code
        FROM forms SEMI JOIN indicator_registry USING (indicator_code)
        GROUP BY plain HAVING count(*) = 1 AND plain != ''
    ) USING (plain)
    WHERE indicator_code != registered_code
)
SELECT s.* REPLACE (coalesce(registered_code, s.indicator_code) AS indicator_code),
       CASE WHEN registered_code IS NOT NULL THEN s.indicator_code END AS original_code
FROM submission_rows AS s LEFT JOIN meant ON s.indicator_code = meant.indicator_code
