-- Applicable cohort items' changes before the history cutoff, by phase.
SELECT DISTINCT guid, log_action, log_date,
       CASE WHEN log_date > date_published THEN 'after_pub' ELSE 'before_pub' END AS phase,
       CASE WHEN log_action = 'has_data_links_updated' THEN log_value END AS data_value,
       CASE WHEN log_action = 'has_coi_updated' THEN
            CASE WHEN log_value IN ('true', 'True', 'TRUE', 'T') THEN TRUE
                 WHEN log_value IN ('false', 'False', 'FALSE', 'F') THEN FALSE END
       END AS coi_value,
       date_published
FROM (
  SELECT *, count(*) OVER (PARTITION BY pp_num) AS n_rows
  FROM ({{cohort_extract}}) ce
  WHERE has_data_links IS DISTINCT FROM 'not_applicable'
) a
WHERE n_rows > 1 AND log_date IS NOT NULL
  AND log_date < TIMESTAMPTZ '2020-07-09 15:47:38+00'
