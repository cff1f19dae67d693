-- Eligible items' view and download events in their observation period.
SELECT DISTINCT ON (ev.event_id) ev.event_id, ev.kind, ev.item_id, ev.visitor_id,
       ev.account_id, ev.arm, ev.ts,
       CAST(least(floor((epoch_us(ev.ts) - epoch_us(e.date_published)) / 86400000000.0), 13) AS INTEGER) AS day
FROM page_events ev
JOIN ({{eligible_items}}) e ON e.guid = ev.item_id
WHERE ev.kind IN ('view', 'download')
  AND ev.ts BETWEEN e.date_published AND e.date_published + INTERVAL 14 DAY
