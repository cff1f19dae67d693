-- Delivery delay per event date and kind.
WITH e AS (
  SELECT DISTINCT ON (event_id) CAST(ts AS DATE) AS event_date, kind,
         (epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0 AS delay
  FROM page_events
)
SELECT event_date, kind, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late_1d,
       CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM e GROUP BY ALL
