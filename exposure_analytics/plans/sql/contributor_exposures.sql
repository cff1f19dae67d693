-- Valid rows of contributors reading their own item.
SELECT * FROM ({{conversion_pairs}}) p
WHERE download_after_view IS DISTINCT FROM FALSE
  AND EXISTS (SELECT 1 FROM ({{contributor_pairs}}) c
              WHERE c.preprint_guid = p.item_id AND c.user_guid = p.participant_id)
