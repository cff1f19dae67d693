-- View counts per UTC hour of eligible items, per visitor.
SELECT item_id, visitor_id, arm, date_trunc('hour', ts) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) w
WHERE kind = 'view' AND visitor_id IS NOT NULL AND arm IS NOT NULL
GROUP BY ALL
