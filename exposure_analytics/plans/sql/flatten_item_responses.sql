-- Per-item download histogram replies as flat rows.
WITH v AS (
  SELECT response_id, item_id, body FROM search_responses
  WHERE pull = 'downloads_hour_item' AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE)
),
b AS (
  SELECT response_id, item_id,
         unnest(json_extract(body, '$.aggregations.downloads_timeframe.downloads_per_hour.buckets[*]')) AS b
  FROM v
)
SELECT response_id, item_id, CAST(b->>'key_as_string' AS TIMESTAMPTZ) AS bucket,
       CAST(b->>'doc_count' AS BIGINT) AS doc_count
FROM b
