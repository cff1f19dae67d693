-- Change-log actions written more than once.
SELECT preprint_id, action, created, params, CAST(count(*) AS BIGINT) AS copies,
       min(id) AS first_id, list_sort(list(id)) AS ids
FROM preprint_log GROUP BY ALL HAVING count(*) > 1
