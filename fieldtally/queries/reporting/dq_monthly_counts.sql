-- Exceptions per reporting month and severity.
SELECT report_month, severity, count(*) AS n FROM dq_exceptions GROUP BY ALL
