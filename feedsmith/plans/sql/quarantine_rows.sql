SELECT source_file, row_num, reason, date, item_id, item_desc, item_index FROM quarantine
