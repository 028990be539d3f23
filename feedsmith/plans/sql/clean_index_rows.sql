SELECT date, item_id, item_desc, item_index, source_file, row_num FROM clean
