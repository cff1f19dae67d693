-- Visitors of each item ranked by views, top 5000.
SELECT item_id, visitor_id, views, CAST(rank AS INTEGER) AS rank FROM (
  SELECT item_id, visitor_id, CAST(count(*) AS BIGINT) AS views,
         row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, visitor_id) AS rank
  FROM (SELECT DISTINCT ON (event_id) item_id, visitor_id FROM page_events
        WHERE kind = 'view' AND item_id IS NOT NULL AND visitor_id IS NOT NULL) e
  GROUP BY item_id, visitor_id
) r WHERE rank <= 5000
