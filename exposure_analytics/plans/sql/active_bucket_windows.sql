-- Every hour window with a download of the item.
SELECT item_id, bucket AS window_start, bucket + INTERVAL 1 HOUR AS window_end
FROM ({{downloads_per_hour_by_item}}) h WHERE n > 0
