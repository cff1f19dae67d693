-- Download counts per UTC second of eligible items, per visitor.
SELECT item_id, visitor_id, arm, date_trunc('second', ts) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) w
WHERE kind = 'download' AND visitor_id IS NOT NULL AND arm IS NOT NULL
GROUP BY ALL
