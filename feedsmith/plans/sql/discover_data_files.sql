SELECT file_id, path, file_name, lower(string_split(file_name, '.')[-1]) AS extension,
       archive_path IS NOT NULL AS in_archive
FROM data_files
