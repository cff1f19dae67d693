-- Raw conversion by arm and statement.
SELECT arm, statement, CAST(count(*) AS BIGINT) AS exposures,
       CAST(sum(converted) AS BIGINT) AS conversions,
       sum(converted) / count(*) AS rate,
       CAST(count(DISTINCT participant_id) AS BIGINT) AS participants,
       CAST(count(DISTINCT guid) AS BIGINT) AS items
FROM ({{model_frame}}) m GROUP BY arm, statement
