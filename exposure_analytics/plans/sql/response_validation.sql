-- Stored replies that are invalid JSON or lack the root their request expects.
SELECT response_id, pull, reason FROM (
  SELECT response_id, pull,
         CASE WHEN NOT ok THEN 'invalid_json'
              WHEN NOT COALESCE(json_type(json_extract(body, '$.aggregations.' || root)) = 'OBJECT', FALSE)
                THEN 'missing_root' END AS reason
  FROM (
    SELECT response_id, pull, COALESCE(json_valid(body), FALSE) AS ok,
           CASE WHEN COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) THEN body END AS body,
           CASE pull WHEN 'views_hour_visitor' THEN 'views_timeframe'
                     WHEN 'views_hour_account' THEN 'views_timeframe'
                     WHEN 'downloads_hour_visitor' THEN 'downloads_timeframe'
                     WHEN 'downloads_hour_item' THEN 'downloads_timeframe'
                     WHEN 'view_crosswalk' THEN 'view_timeframe'
                     WHEN 'download_crosswalk' THEN 'download_timeframe' END AS root
    FROM search_responses
  ) a
) x WHERE reason IS NOT NULL
