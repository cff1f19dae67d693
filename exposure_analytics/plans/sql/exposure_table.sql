-- The analysis table.
SELECT f.item_id AS guid, f.participant_id, f.arm, f.first_view, f.first_download,
       f.converted, s.statement, COALESCE(t.cum_downloads, 0) AS cum_downloads,
       e.date_published
FROM ({{first_exposure}}) f
JOIN ({{exposure_statement}}) s
  ON s.item_id = f.item_id AND s.participant_id = f.participant_id AND s.arm = f.arm
LEFT JOIN ({{download_timeline}}) t ON t.item_id = f.item_id AND t.second = f.first_view
JOIN ({{eligible_items}}) e ON e.guid = f.item_id
