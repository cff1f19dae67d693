-- Rows made at the last change time per item, action and phase.
SELECT guid, log_action, phase, log_date, data_value, coi_value, last_change
FROM (
  SELECT *, max(log_date) OVER (PARTITION BY guid, log_action, phase) AS last_change
  FROM ({{statement_history}}) h
) x
WHERE log_date = last_change
