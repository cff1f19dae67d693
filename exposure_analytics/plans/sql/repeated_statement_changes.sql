-- Repeated statement and conflict changes of items published since launch.
SELECT c.log_id, c.preprint_id, c.log_date, c.log_action, c.log_value,
       c.num_data_updates, c.num_coi_updates, p.date_published
FROM ({{statement_change_rows}}) c
JOIN preprints p ON p.id = c.preprint_id
WHERE p.date_published >= TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
