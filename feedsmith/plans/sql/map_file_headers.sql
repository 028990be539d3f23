SELECT file_id, path, date_pos, item_id_pos, item_desc_pos, item_index_pos, missing FROM header_missing
