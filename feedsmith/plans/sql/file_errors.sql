SELECT path AS source_file, 'unreadable' AS kind, 'File could not be read: no header row' AS error
FROM data_files WHERE header IS NULL
UNION ALL
SELECT path, 'missing_columns',
       'Missing required columns: [' || array_to_string(list_transform(missing, lambda m: '''' || m || ''''), ', ') || ']'
FROM header_missing WHERE len(missing) > 0
