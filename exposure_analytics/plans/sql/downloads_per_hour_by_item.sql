-- Download counts per UTC hour of eligible items, per item.
SELECT item_id, date_trunc('hour', ts) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) w
WHERE kind = 'download' AND TRUE
GROUP BY ALL
