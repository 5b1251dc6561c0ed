-- Each file at its highest revision, the first version being revision 0.
SELECT * FROM latest_revisions
UNION ALL BY NAME
SELECT *, 0 AS revision FROM standardize_submissions ANTI JOIN resubmission_rows USING (batch_month, source_file)
