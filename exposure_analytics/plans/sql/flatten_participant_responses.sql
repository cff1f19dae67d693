-- Per-participant histogram replies as flat rows, one per innermost bucket.
WITH v AS (
  SELECT response_id, item_id, pull, body FROM search_responses
  WHERE (pull LIKE '%\_visitor' ESCAPE '\' OR pull LIKE '%\_account' ESCAPE '\') AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE)
),
roots AS (
  SELECT response_id, item_id, pull, 'views' AS kind,
         json_extract(body, '$.aggregations.views_timeframe') AS root FROM v
  UNION ALL
  SELECT response_id, item_id, pull, 'downloads' AS kind,
         json_extract(body, '$.aggregations.downloads_timeframe') AS root FROM v
),
u AS (
  SELECT response_id, item_id, pull, kind, unnest(json_extract(root, '$.users.buckets[*]')) AS u
  FROM roots WHERE root IS NOT NULL
),
c AS (
  SELECT response_id, item_id, pull, kind, u->>'key' AS participant,
         unnest(json_extract(u, '$.condition.buckets[*]')) AS c
  FROM u
),
t AS (
  SELECT response_id, item_id, pull, kind, participant,
         CASE c->>'key_as_string' WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS arm,
         unnest(CASE kind WHEN 'views' THEN json_extract(c, '$.views_per_hour.buckets[*]')
                          ELSE json_extract(c, '$.downloads_per_hour.buckets[*]') END) AS b
  FROM c
)
SELECT response_id, item_id, pull, kind, participant, arm,
       CAST(b->>'key_as_string' AS TIMESTAMPTZ) AS bucket, CAST(b->>'doc_count' AS BIGINT) AS doc_count
FROM t
