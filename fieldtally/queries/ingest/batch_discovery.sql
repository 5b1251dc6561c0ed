-- The submission files and other files of each month folder.
SELECT split_part(file_path, '/', 1) AS batch_month,
       count(*) FILTER (is_submission AND suffix(file_path, '.csv')) AS csv_files,
       count(*) FILTER (is_submission AND suffix(file_path, '.xlsx')) AS workbook_files,
       count(*) FILTER (NOT is_submission) AS ignored_files,
       coalesce(sum(octet_length(content)) FILTER (is_submission), 0)::BIGINT AS total_bytes,
       bool_or(is_submission) AS ready
FROM (
    SELECT *, len(string_split(file_path, '/')) = 2
              AND (suffix(file_path, '.csv') OR suffix(file_path, '.xlsx')) AS is_submission
    FROM submission_files
    WHERE regexp_matches(file_path, '^\d{4}-\d{2}/')
)
GROUP BY 1
