-- Running total of eligible items' downloads by second, with first-view seconds.
WITH d AS (
  SELECT item_id, date_trunc('second', ts) AS second, count(*) AS n
  FROM ({{events_in_windows}}) w
  WHERE kind = 'download'
  GROUP BY ALL
),
s AS (
  SELECT item_id, second, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT * FROM d
    UNION ALL
    SELECT DISTINCT item_id, first_view AS second, 0 AS n FROM ({{first_exposure}}) f
  ) u GROUP BY ALL
)
SELECT item_id, second, n,
       CAST(sum(n) OVER (PARTITION BY item_id ORDER BY second
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_downloads
FROM s
