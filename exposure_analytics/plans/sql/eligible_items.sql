-- Cohort items with an applicable current statement and a public id.
SELECT DISTINCT guid, date_published
FROM ({{cohort_extract}}) ce
WHERE has_data_links IS DISTINCT FROM 'not_applicable' AND guid IS NOT NULL
