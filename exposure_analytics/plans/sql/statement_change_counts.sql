-- Changes per item, action and phase.
SELECT guid, log_action, phase, CAST(count(*) AS BIGINT) AS changes
FROM ({{statement_history}}) h
GROUP BY ALL
