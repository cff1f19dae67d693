-- First second per item, participant, arm and kind, where a visitor counts for
-- every linked account even if its events carried one.
SELECT item_id, COALESCE(r.account_id, c.account_id, r.visitor_id) AS participant_id, arm, r.kind,
       min(date_trunc('second', ts)) AS first_ts
FROM (
  SELECT item_id, kind, arm, ts, visitor_id,
         CASE WHEN visitor_id IS NULL THEN account_id END AS account_id
  FROM ({{events_in_windows}}) e
  WHERE arm IS NOT NULL AND (visitor_id IS NOT NULL OR account_id IS NOT NULL)
) r LEFT JOIN ({{identity_crosswalk}}) c ON c.kind = r.kind AND c.visitor_id = r.visitor_id
GROUP BY ALL
