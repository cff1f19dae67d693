-- Items with more than one latest data-statement change.
SELECT guid, CAST(count(*) AS BIGINT) AS changes
FROM ({{latest_statement_change}}) l
WHERE log_action = 'has_data_links_updated'
GROUP BY guid
HAVING count(*) > 1
