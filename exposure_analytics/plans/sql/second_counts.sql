-- Events per second and reader, of which every histogram is a sum.
SELECT CAST(ts AS DATE) AS event_date, kind, item_id, visitor_id, account_id, arm,
       date_trunc('second', ts) AS second, CAST(count(*) AS BIGINT) AS n
FROM ({{events_in_windows}}) e
GROUP BY ALL
