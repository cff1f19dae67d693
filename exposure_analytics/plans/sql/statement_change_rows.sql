-- Statement and conflict changes since launch of items where either answer
-- changed more than once (counts NULL when an item has none of that action).
SELECT * FROM (
  SELECT id AS log_id, preprint_id, created AS log_date, action AS log_action,
         CASE WHEN COALESCE(CASE WHEN json_valid(params) THEN json_type(params) = 'OBJECT' END, FALSE)
              THEN params->>'value' END AS log_value,
         NULLIF(count(*) FILTER (WHERE action = 'has_data_links_updated')
                OVER (PARTITION BY preprint_id), 0) AS num_data_updates,
         NULLIF(count(*) FILTER (WHERE action = 'has_coi_updated')
                OVER (PARTITION BY preprint_id), 0) AS num_coi_updates
  FROM preprint_log
  WHERE created >= TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
    AND action IN ('has_data_links_updated', 'has_coi_updated')
) c
WHERE num_data_updates > 1 OR num_coi_updates > 1
