-- First second per item, participant, arm and kind.
SELECT item_id, participant_id, arm, kind, min(ts_s) AS first_ts
FROM ({{stitched_activity}}) s
GROUP BY ALL
