-- Unfinished submissions reaching each logged action, per period.
SELECT l.action,
       CASE WHEN p.created < TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
            THEN 'pre_exp' ELSE 'during_exp' END AS timeframe,
       CAST(count(*) AS BIGINT) AS num_items
FROM preprints p
LEFT JOIN (
  SELECT DISTINCT preprint_id, action FROM preprint_log
  WHERE created >= TIMESTAMPTZ '2020-04-30 20:37:53.449468+00'
) l ON l.preprint_id = p.id
WHERE p.created BETWEEN TIMESTAMPTZ '2020-04-30 20:37:53.449468+00'
                    AND TIMESTAMPTZ '2020-07-09 14:42:50.148795+00'
  AND p.provider_id IS NOT NULL AND p.provider_id <> 7
  AND p.machine_state = 'initial'
GROUP BY ALL
