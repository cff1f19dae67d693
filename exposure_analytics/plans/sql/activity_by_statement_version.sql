-- Views and downloads while each version of an item's statement was in force.
WITH v AS (
  SELECT guid, changed_at, max(statement) AS statement FROM ({{statement_versions}}) v GROUP BY ALL
),
p AS (
  SELECT v.guid, CAST(row_number() OVER w AS INTEGER) AS version, statement,
         CASE WHEN row_number() OVER w = 1 THEN date_published ELSE changed_at END AS starts_at,
         COALESCE(lead(changed_at) OVER w, date_published + INTERVAL 14 DAY) AS ends_at,
         lead(v.guid) OVER w IS NULL AS final
  FROM v JOIN ({{eligible_items}}) e ON e.guid = v.guid
  WINDOW w AS (PARTITION BY v.guid ORDER BY changed_at NULLS FIRST)
)
SELECT p.guid, version, starts_at, ends_at, statement, a.arm,
       count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'download') AS downloads
FROM p CROSS JOIN (VALUES (TRUE), (FALSE)) a(arm)
LEFT JOIN ({{events_in_windows}}) e
  ON e.item_id = p.guid AND e.arm = a.arm AND e.ts >= starts_at AND (e.ts < ends_at OR (final AND e.ts = ends_at))
GROUP BY ALL
