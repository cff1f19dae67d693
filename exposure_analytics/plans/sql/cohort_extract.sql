-- The experiment cohort with its repeated statement changes.
SELECT g._id AS guid, pr.code AS pp_provider, p.id AS pp_num, p.machine_state,
       p.date_withdrawn, p.date_published, p.modified, c.log_id, c.log_date,
       c.log_action, c.log_value, p.has_coi, p.has_data_links, p.data_links,
       p.why_no_data, p.article_doi
FROM preprints p
LEFT JOIN guids g ON g.object_id = p.id AND g.content_type_id = 47
LEFT JOIN providers pr ON pr.id = p.provider_id
LEFT JOIN ({{statement_change_rows}}) c ON c.preprint_id = p.id
WHERE p.date_published BETWEEN TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
                           AND TIMESTAMPTZ '2020-06-25 14:42:50.148795+00'
  AND p.provider_id IS NOT NULL AND p.provider_id <> 7
  AND (p.spam_status IS NULL OR p.spam_status <> 2)
  AND p.has_data_links IS NOT NULL
  AND p.ever_public IS TRUE AND p.is_published IS TRUE
