SELECT date, item_id, item_index FROM batch_measurements
