-- Account and visitor ids seen together, per kind, in the crosswalk period.
SELECT DISTINCT kind, account_id, visitor_id
FROM page_events
WHERE ts BETWEEN TIMESTAMPTZ '2020-06-04 15:47:38+00' AND TIMESTAMPTZ '2020-07-09 14:19:00+00'
  AND kind IN ('view', 'download')
  AND account_id IS NOT NULL AND visitor_id IS NOT NULL
