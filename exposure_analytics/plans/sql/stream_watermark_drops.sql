-- Events that a stream drops as late, per lateness bound, hour and kind.
SELECT bound_hours, hour, kind, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE hour + to_hours(1) <= mark - to_hours(bound_hours)) AS BIGINT)
         AS dropped
FROM (
  SELECT date_trunc('hour', ts) AS hour, kind, mark
  FROM ({{event_ingest}}) e LEFT JOIN (
    SELECT ingested_at, max(max(ts)) OVER (
             ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM ({{event_ingest}}) i WHERE ingested_at IS NOT NULL GROUP BY ingested_at
  ) m USING (ingested_at)
) r CROSS JOIN (SELECT unnest([1, 24, 72, 168, 240]) AS bound_hours) b
GROUP BY bound_hours, hour, kind
HAVING dropped > 0
