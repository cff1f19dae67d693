-- Contributor rows with the public ids of their item and account.
SELECT c.id, c.preprint_id, c.user_id, gi._id AS item_guid, gu._id AS account_guid
FROM contributors c
LEFT JOIN guids gi ON gi.object_id = c.preprint_id AND gi.content_type_id = 47
LEFT JOIN guids gu ON gu.object_id = c.user_id AND gu.content_type_id = 18
