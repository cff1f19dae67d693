-- Fourteen daily windows per eligible item from its publication instant.
SELECT e.guid, CAST(d.day AS INTEGER) AS day,
       e.date_published + d.day * INTERVAL 1 DAY AS window_start,
       e.date_published + (d.day + 1) * INTERVAL 1 DAY AS window_end
FROM ({{eligible_items}}) e
CROSS JOIN (SELECT range AS day FROM range(14)) d
