-- Raw event rows left out of the clean table, with the reason.
SELECT DISTINCT ON (event_id) event_id, kind, item_id,
       CASE WHEN kind IS NULL OR kind NOT IN ('view', 'download') THEN 'bad_kind'
            ELSE 'no_item' END AS reason
FROM page_events
WHERE kind IS NULL OR kind NOT IN ('view', 'download') OR item_id IS NULL
