-- Statement versions around publication per applicable cohort item.
WITH app AS (
  SELECT * FROM ({{cohort_extract}}) ce
  WHERE has_data_links IS DISTINCT FROM 'not_applicable' AND guid IS NOT NULL
),
items AS (
  SELECT DISTINCT guid, date_published, has_data_links FROM app
),
changes AS (
  SELECT guid, date_published, log_date, log_value FROM app
  WHERE log_action = 'has_data_links_updated' AND log_date IS NOT NULL
),
before AS (
  SELECT guid, log_date AS changed_at, 'before_pub' AS phase, log_value AS statement
  FROM (
    SELECT *, row_number() OVER (PARTITION BY guid
                                 ORDER BY log_date DESC, log_value DESC NULLS LAST) AS rn
    FROM changes WHERE log_date <= date_published
  ) b WHERE rn = 1
),
after AS (
  SELECT DISTINCT guid, log_date AS changed_at, 'after_pub' AS phase, log_value AS statement
  FROM changes
  WHERE log_date > date_published AND log_date <= date_published + INTERVAL 14 DAY
),
versions AS (SELECT * FROM before UNION ALL SELECT * FROM after)
SELECT * FROM versions
UNION ALL
SELECT i.guid, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR), i.has_data_links
FROM items i WHERE i.guid NOT IN (SELECT guid FROM versions)
