-- Hour windows holding some visitor's first view of an item in an arm.
SELECT DISTINCT item_id, min(bucket) AS window_start, min(bucket) + INTERVAL 1 HOUR AS window_end
FROM ({{views_per_hour_by_visitor}}) h
GROUP BY item_id, visitor_id, arm
