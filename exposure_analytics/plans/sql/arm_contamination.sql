-- Participants with retained rows in both arms of an item.
SELECT item_id, participant_id, CAST(count(*) AS BIGINT) AS arms
FROM ({{retained_exposures}}) r
GROUP BY ALL HAVING count(*) > 1
