-- Arrivals per UTC day and month folder.
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, batch_month,
       count(*) AS raw_rows, count(clean.value) AS clean_rows, count(*) - count(clean.value) AS rejected_rows,
       count(*) FILTER (coalesce(length(given.submitted_on), 0) < 10) AS flagged_rows,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM submission_rows AS given LEFT JOIN clean_submissions AS clean USING (batch_month, source_file, row_idx)
GROUP BY ALL
