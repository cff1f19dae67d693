-- Statement in force at each first exposure's first view.
SELECT item_id, participant_id, arm, first_view, statement, changed_at
FROM (
  SELECT f.item_id, f.participant_id, f.arm, f.first_view, v.statement, v.changed_at,
         row_number() OVER (
           PARTITION BY f.item_id, f.participant_id, f.arm
           ORDER BY CASE WHEN v.changed_at <= f.first_view THEN 0
                         WHEN v.changed_at IS NULL THEN 1 ELSE 2 END,
                    CASE WHEN v.changed_at <= f.first_view THEN -epoch_us(v.changed_at)
                         ELSE epoch_us(v.changed_at) END,
                    v.statement DESC NULLS LAST) AS rn
  FROM ({{first_exposure}}) f
  JOIN ({{statement_versions}}) v ON v.guid = f.item_id
) x WHERE rn = 1
