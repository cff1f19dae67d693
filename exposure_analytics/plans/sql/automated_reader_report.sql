-- Visitors reading at least 1000 distinct items.
WITH e AS (
  SELECT DISTINCT ON (event_id) visitor_id, item_id, ts FROM page_events
  WHERE visitor_id IS NOT NULL AND kind IN ('view', 'download')
)
SELECT visitor_id, CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(count(*) AS BIGINT) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM e GROUP BY visitor_id HAVING count(DISTINCT item_id) >= 1000
