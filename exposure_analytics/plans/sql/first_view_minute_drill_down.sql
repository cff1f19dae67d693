-- Minute view counts per visitor and arm inside first-view hour windows.
SELECT item_id, visitor_id, arm, date_trunc('minute', ts) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) w
WHERE kind = 'view' AND visitor_id IS NOT NULL AND arm IS NOT NULL
  AND (item_id, date_trunc('hour', ts)) IN (
    SELECT (item_id, window_start) FROM ({{first_bucket_windows}}) f)
GROUP BY ALL
