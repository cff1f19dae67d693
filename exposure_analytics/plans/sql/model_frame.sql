-- Applicable exposures with provider, journal-version flag and factor codes.
WITH attrs AS (
  SELECT DISTINCT ON (guid) guid, pp_provider, article_doi
  FROM ({{cohort_extract}}) ce WHERE guid IS NOT NULL
)
SELECT x.guid, x.participant_id, a.pp_provider AS provider,
       CASE WHEN a.article_doi IS NULL THEN 'no' ELSE 'yes' END AS has_doi,
       x.arm, x.statement, x.converted, x.cum_downloads,
       CASE WHEN a.article_doi IS NULL THEN 0 ELSE 1 END AS has_doi_code,
       CASE WHEN x.arm THEN 1 WHEN NOT x.arm THEN 0 END AS arm_code,
       CASE x.statement WHEN 'no' THEN 0 WHEN 'available' THEN 1 END AS statement_code
FROM ({{exposure_table}}) x
LEFT JOIN attrs a ON a.guid = x.guid
WHERE x.statement IS DISTINCT FROM 'not_applicable'
