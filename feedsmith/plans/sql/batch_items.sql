SELECT item_id, item_desc FROM batch_items
