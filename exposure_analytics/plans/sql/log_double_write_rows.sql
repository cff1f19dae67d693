-- Every copy of a change-log action written more than once.
WITH g AS (
  SELECT preprint_id, action, created, params, CAST(count(*) AS BIGINT) AS copies,
         min(id) AS first_id
  FROM preprint_log GROUP BY ALL HAVING count(*) > 1)
SELECT l.id, l.preprint_id, l.action, l.created, l.params, g.copies, g.first_id,
       l.id = g.first_id AS is_first
FROM preprint_log l
JOIN g ON l.preprint_id = g.preprint_id AND l.action = g.action
      AND l.created = g.created AND l.params = g.params
