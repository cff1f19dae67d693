-- Arm split per provider with the chi-square statistic against an even split.
SELECT provider, shown, hidden, shown / (shown + hidden) AS share,
       power(shown - hidden, 2) / (shown + hidden) AS chi2
FROM (
  SELECT provider, CAST(count(*) FILTER (WHERE arm) AS BIGINT) AS shown,
         CAST(count(*) FILTER (WHERE NOT arm) AS BIGINT) AS hidden
  FROM ({{model_frame}}) m GROUP BY provider
) c
