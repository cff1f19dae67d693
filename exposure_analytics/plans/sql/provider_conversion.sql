-- Exposures and conversion per provider and arm.
SELECT provider, arm, CAST(count(*) AS BIGINT) AS exposures,
       CAST(sum(converted) AS BIGINT) AS conversions, sum(converted) / count(*) AS rate,
       CAST(count(DISTINCT guid) AS BIGINT) AS items
FROM ({{model_frame}}) m GROUP BY provider, arm
