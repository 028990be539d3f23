SELECT item_id, item_desc FROM items_after
