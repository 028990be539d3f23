SELECT source_file, row_num, date, item_id, item_desc, item_index, malformed FROM staged
