SELECT source_file, row_num, header_len AS expected, cell_count AS actual, 'Malformed row' AS reason
FROM staged WHERE malformed
