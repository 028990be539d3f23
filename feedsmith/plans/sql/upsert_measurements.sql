SELECT date, item_id, item_index FROM measurements_after
