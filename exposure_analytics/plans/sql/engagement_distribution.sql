-- Participants by number of analysis rows, with each count's share.
WITH per AS (SELECT participant_id, count(*) AS items FROM ({{exposure_table}}) x GROUP BY 1),
d AS (SELECT CAST(items AS BIGINT) AS items, CAST(count(*) AS BIGINT) AS participants FROM per GROUP BY 1)
SELECT items, participants,
       round_even(100.0 * participants / sum(participants) OVER (), 2) AS percent
FROM d
