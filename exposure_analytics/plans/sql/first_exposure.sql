-- The earliest retained arm(s) per item and participant.
SELECT item_id, participant_id, arm, first_view, first_download, converted, download_after_view
FROM (
  SELECT *, min(first_view) OVER (PARTITION BY item_id, participant_id) AS m
  FROM ({{retained_exposures}}) r
) x WHERE first_view = m
