SELECT source_file, row_num, date, item_id, kept_file, kept_row_num, same_values FROM duplicates
