-- Views, downloads and distinct readers per item, observation day and arm.
SELECT item_id, day, arm,
       CAST(count(*) FILTER (WHERE kind = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE kind = 'download') AS BIGINT) AS downloads,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM ({{events_in_windows}}) w
GROUP BY ALL
