-- In-window events with an arm, attributed to participants.
SELECT w.event_id, w.kind, w.item_id,
       COALESCE(w.account_id, x.account_id, w.visitor_id) AS participant_id,
       w.arm, date_trunc('second', w.ts) AS ts_s
FROM ({{events_in_windows}}) w
LEFT JOIN ({{identity_crosswalk}}) x
  ON w.account_id IS NULL AND x.kind = w.kind AND x.visitor_id = w.visitor_id
WHERE w.arm IS NOT NULL AND (w.account_id IS NOT NULL OR w.visitor_id IS NOT NULL)
