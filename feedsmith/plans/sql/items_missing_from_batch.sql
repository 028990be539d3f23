SELECT s.item_id, s.item_desc, (SELECT max(date) FROM stored_index x WHERE x.item_id = s.item_id) AS last_date
FROM stored_items s WHERE NOT EXISTS (SELECT 1 FROM batch_items b WHERE b.item_id = s.item_id)
