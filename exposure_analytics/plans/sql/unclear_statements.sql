-- Items whose statement during the experiment is in doubt.
WITH i AS (
  SELECT e.guid, e.date_published, p.id, p.has_data_links, p.data_links
  FROM ({{eligible_items}}) e JOIN guids g ON g._id = e.guid AND g.content_type_id = 47
  JOIN preprints p ON p.id = g.object_id
),
l AS (
  SELECT i.guid, i.date_published, created, i.has_data_links,
         lower(trim(CASE WHEN json_valid(params) THEN json_extract_string(params, '$.value') END, ' ')) AS value
  FROM i JOIN preprint_log l ON l.preprint_id = i.id AND l.action = 'has_data_links_updated'
),
f AS (
  SELECT guid, min(created) > min(date_published) AS late_start,
         count(DISTINCT value) FILTER (WHERE created > date_published
           AND created <= date_published + INTERVAL 14 DAY) > 1 AS changed_after,
         NOT bool_or(created = latest AND value IS NOT DISTINCT FROM lower(trim(has_data_links, ' '))) AS log_disagrees
  FROM (SELECT *, max(created) OVER (PARTITION BY guid) AS latest FROM l WHERE value IS NOT NULL) x
  GROUP BY guid
)
SELECT guid, no_links, late_start, changed_after, log_disagrees, COALESCE(n, 0) AS exposures
FROM (
  SELECT i.guid, COALESCE(has_data_links = 'available', FALSE) AND (data_links IS NULL OR trim(data_links, ' ') = ''
           OR COALESCE(CASE WHEN json_valid(data_links) THEN json_array_length(data_links) = 0
                            AND json_type(data_links) = 'ARRAY' END, FALSE)) AS no_links,
         COALESCE(late_start, FALSE) AS late_start, COALESCE(changed_after, FALSE) AS changed_after,
         COALESCE(log_disagrees, FALSE) AS log_disagrees
  FROM i LEFT JOIN f USING (guid)
) x LEFT JOIN (SELECT guid, count(*) AS n FROM ({{exposure_table}}) e GROUP BY guid) c USING (guid)
WHERE no_links OR late_start OR changed_after OR log_disagrees
