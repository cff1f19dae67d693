-- View counts per UTC second of eligible items, per account.
SELECT item_id, account_id, arm, date_trunc('second', ts) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) w
WHERE kind = 'view' AND visitor_id IS NULL AND account_id IS NOT NULL AND arm IS NOT NULL
GROUP BY ALL
