-- Unfinished submissions created in the cohort period, by conflict answer.
SELECT has_coi, CAST(count(*) AS BIGINT) AS num_items
FROM preprints
WHERE created BETWEEN TIMESTAMPTZ '2020-06-04 14:42:50.148795+00'
                  AND TIMESTAMPTZ '2020-06-25 14:42:50.148795+00'
  AND provider_id IS NOT NULL AND provider_id <> 7
  AND machine_state = 'initial'
GROUP BY has_coi
