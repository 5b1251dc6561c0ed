-- The mart under the newest edition.
SELECT report_month, indicator_code, region, gender, age_band, actual_value, e.baseline, e.target,
       round(actual_value * 10000 / nullif(e.target, 0)) / 10000 AS progress_to_target,
       e.issued_on IS NOT NULL AS in_national_views
FROM gold_indicator_mart LEFT JOIN (SELECT * FROM edition_listings WHERE is_newest) AS e USING (indicator_code)
