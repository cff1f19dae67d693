-- Download counts per UTC hour of eligible items, per account.
SELECT item_id, account_id, arm, date_trunc('hour', ts) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) w
WHERE kind = 'download' AND visitor_id IS NULL AND account_id IS NOT NULL AND arm IS NOT NULL
GROUP BY ALL
