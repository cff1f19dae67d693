-- Statement and conflict changes per item since launch; NULL when none.
SELECT p.id, a.data_updates, a.coi_updates
FROM preprints p
LEFT JOIN (
  SELECT preprint_id,
         CAST(NULLIF(count(*) FILTER (WHERE action = 'has_data_links_updated'), 0) AS BIGINT) AS data_updates,
         CAST(NULLIF(count(*) FILTER (WHERE action = 'has_coi_updated'), 0) AS BIGINT) AS coi_updates
  FROM preprint_log
  WHERE created >= TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
  GROUP BY preprint_id
) a ON a.preprint_id = p.id
