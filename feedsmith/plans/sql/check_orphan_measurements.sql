SELECT date, item_id FROM measurements_after m
WHERE NOT EXISTS (SELECT 1 FROM items_after i WHERE i.item_id = m.item_id)
