-- Conversion by observation day of the first view and by arm.
SELECT CAST(least(floor((epoch_us(first_view) - epoch_us(date_published)) / 86400000000.0), 13) AS INTEGER) AS day,
       arm, CAST(count(*) AS BIGINT) AS exposures, CAST(sum(converted) AS BIGINT) AS conversions,
       sum(converted) / count(*) AS rate, CAST(count(DISTINCT guid) AS BIGINT) AS items
FROM ({{exposure_table}}) x
GROUP BY ALL
