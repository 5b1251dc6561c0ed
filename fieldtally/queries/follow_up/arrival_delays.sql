-- Days from the end of the folder's month to the arrival of each team's rows.
WITH arrivals AS (
    SELECT batch_month, team, last_day(first_day) AS month_end, make_timestamp(epoch_us(received_at))::DATE AS arrival,
           CASE WHEN regexp_full_match(submitted_on, '\d{4}[-/]\d{2}[-/]\d{2}') AND submitted_on >= '0001'
                THEN TRY_CAST(replace(submitted_on, '/', '-') AS DATE) END AS dated
    FROM submission_rows JOIN real_batch_months USING (batch_month)
)
SELECT batch_month, team,
       min(arrival - month_end)::INTEGER AS first_arrival_days, max(arrival - month_end)::INTEGER AS last_arrival_days,
       max(arrival - dated)::INTEGER AS max_days_in_transit
FROM arrivals
GROUP BY ALL
