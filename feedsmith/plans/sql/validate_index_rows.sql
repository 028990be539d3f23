SELECT source_file, row_num, reason FROM tagged WHERE NOT malformed
