-- Finished and unfinished submissions per provider and period.
SELECT CASE WHEN p.created < TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
            THEN 'pre_exp' ELSE 'during_exp' END AS timeframe,
       pr.code AS provider,
       CASE WHEN p.machine_state = 'initial' THEN 'not_finished' ELSE 'finished' END AS completion,
       CAST(count(*) AS BIGINT) AS num_items
FROM preprints p
LEFT JOIN providers pr ON pr.id = p.provider_id
WHERE p.created BETWEEN TIMESTAMPTZ '2020-04-30 20:37:53.449468+00'
                    AND TIMESTAMPTZ '2020-07-09 14:42:50.148795+00'
  AND p.provider_id IS NOT NULL AND p.provider_id <> 7
  AND (p.spam_status IS NULL OR p.spam_status <> 2)
GROUP BY ALL
