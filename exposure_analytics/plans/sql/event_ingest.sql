-- One row per distinct usable event id, with its UTC event date.
SELECT DISTINCT ON (event_id) event_id, kind, item_id, visitor_id, account_id, arm,
       ts, ingested_at, CAST(ts AS DATE) AS event_date
FROM page_events
WHERE kind IN ('view', 'download') AND item_id IS NOT NULL
