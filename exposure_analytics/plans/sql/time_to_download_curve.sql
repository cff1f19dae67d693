-- Kaplan-Meier estimate of downloading within a time of the first view.
WITH t AS (
  SELECT arm, statement, converted,
         CASE WHEN converted = 1 THEN epoch_us(first_download) - epoch_us(first_view)
              ELSE epoch_us(date_published + INTERVAL 14 DAY) - epoch_us(first_view) END // 1000000 AS seconds
  FROM ({{exposure_table}}) e WHERE statement IN ('no', 'available')
),
d AS (SELECT arm, statement, seconds, count(*) AS downloads FROM t WHERE converted = 1 GROUP BY ALL),
r AS (
  SELECT d.arm, d.statement, d.seconds, d.downloads, count(*) AS at_risk
  FROM d JOIN t ON t.arm = d.arm AND t.statement = d.statement AND t.seconds >= d.seconds GROUP BY ALL
),
s AS (
  SELECT r.*, (SELECT product(1 - q.downloads / q.at_risk) FROM r q
               WHERE q.arm = r.arm AND q.statement = r.statement AND q.seconds <= r.seconds) AS still,
         (SELECT sum(q.downloads / (q.at_risk * (q.at_risk - q.downloads))) FROM r q
          WHERE q.arm = r.arm AND q.statement = r.statement AND q.seconds <= r.seconds) AS spread
  FROM r
)
SELECT arm, statement, seconds, at_risk, downloads, 1 - still AS share,
       CASE WHEN still > 0 THEN still * sqrt(spread) END AS std_error
FROM s
