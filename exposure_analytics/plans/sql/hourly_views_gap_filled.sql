-- Hourly view series per visitor, arm and observation day with empty hours filled.
WITH c AS (
  SELECT item_id, visitor_id, arm, day, date_trunc('hour', ts) AS bucket, count(*) AS n
  FROM ({{events_in_windows}}) w
  WHERE kind = 'view' AND visitor_id IS NOT NULL AND arm IS NOT NULL
  GROUP BY ALL
),
r AS (
  SELECT item_id, visitor_id, arm, day, min(bucket) AS lo, max(bucket) AS hi
  FROM c GROUP BY ALL
),
g AS (
  SELECT item_id, visitor_id, arm, day,
         unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket
  FROM r
)
SELECT g.item_id, g.visitor_id, g.arm, g.day, g.bucket, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (item_id, visitor_id, arm, day, bucket)
