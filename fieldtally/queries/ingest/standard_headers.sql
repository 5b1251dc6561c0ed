-- Every header that gives a standard column.
SELECT header, name, header <> name AS is_alias
FROM (VALUES
    ('report_month', 'report_month'), ('month', 'report_month'),
    ('team', 'team'),
    ('indicator_code', 'indicator_code'), ('indicator', 'indicator_code'),
    ('region', 'region'),
    ('gender', 'gender'),
    ('age_band', 'age_band'), ('age_group', 'age_band'),
    ('value', 'value'), ('reported_value', 'value'),
    ('submitted_on', 'submitted_on'), ('submission_date', 'submitted_on')
) AS known(header, name)
