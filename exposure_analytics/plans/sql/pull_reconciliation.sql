-- Stored hourly replies against the event log, per item, day and pull.
WITH pulls AS (
  SELECT unnest(['views_hour_visitor', 'downloads_hour_visitor', 'views_hour_account',
                 'downloads_hour_item']) AS pull
),
events AS (
  SELECT response_id, sum(doc_count) AS n FROM (
    SELECT response_id, doc_count FROM ({{flatten_participant_responses}}) p
    UNION ALL SELECT response_id, doc_count FROM ({{flatten_item_responses}}) i) x
  GROUP BY response_id
),
replies AS (
  SELECT r.item_id, r.pull, r.window_start, count(*) AS stored,
         count(*) FILTER (WHERE b.response_id IS NULL) AS readable,
         arg_max(COALESCE(e.n, 0), r.response_id) FILTER (WHERE b.response_id IS NULL) AS reply_events
  FROM search_responses r
  LEFT JOIN ({{response_validation}}) b ON b.response_id = r.response_id
  LEFT JOIN events e ON e.response_id = r.response_id
  GROUP BY ALL
),
log AS (
  SELECT item_id, day, pull, count(*) AS n
  FROM ({{events_in_windows}}) e, pulls
  WHERE (pull = 'views_hour_visitor' AND kind = 'view' AND visitor_id IS NOT NULL AND arm IS NOT NULL)
     OR (pull = 'downloads_hour_visitor' AND kind = 'download' AND visitor_id IS NOT NULL AND arm IS NOT NULL)
     OR (pull = 'views_hour_account' AND kind = 'view' AND account_id IS NOT NULL
         AND visitor_id IS NULL AND arm IS NOT NULL)
     OR (pull = 'downloads_hour_item' AND kind = 'download')
  GROUP BY ALL
)
SELECT guid, day, pull, CAST(stored AS BIGINT) AS stored, CAST(readable AS BIGINT) AS readable,
       CAST(reply_events AS BIGINT) AS reply_events, CAST(log_events AS BIGINT) AS log_events,
       CASE WHEN stored = 0 THEN 'missing' WHEN readable = 0 THEN 'unreadable'
            WHEN reply_events = log_events THEN 'agrees' ELSE 'differs' END AS status
FROM (
  SELECT w.guid, w.day, p.pull, COALESCE(r.stored, 0) AS stored, COALESCE(r.readable, 0) AS readable,
         r.reply_events, COALESCE(l.n, 0) AS log_events
  FROM ({{observation_windows}}) w CROSS JOIN pulls p
  LEFT JOIN replies r ON r.item_id = w.guid AND r.pull = p.pull AND r.window_start = w.window_start
  LEFT JOIN log l ON l.item_id = w.guid AND l.day = w.day AND l.pull = p.pull
) x
