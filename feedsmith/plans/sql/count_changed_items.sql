SELECT count_if(s.item_desc <> b.item_desc) AS changed_items
FROM stored_items s JOIN batch_items b ON s.item_id = b.item_id
