-- Distinct account and visitor pairs from stored crosswalk replies.
WITH v AS (
  SELECT body FROM search_responses
  WHERE pull IN ('view_crosswalk', 'download_crosswalk') AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE)
),
roots AS (
  SELECT 'view' AS kind, json_extract(body, '$.aggregations.view_timeframe') AS root FROM v
  UNION ALL
  SELECT 'download' AS kind, json_extract(body, '$.aggregations.download_timeframe') AS root FROM v
),
a AS (
  SELECT kind, unnest(json_extract(root, '$.user.buckets[*]')) AS a FROM roots WHERE root IS NOT NULL
),
p AS (
  SELECT kind, a->>'key' AS account_id, unnest(json_extract(a, '$.users.buckets[*]')) AS v FROM a
)
SELECT DISTINCT kind, account_id, v->>'key' AS visitor_id FROM p
