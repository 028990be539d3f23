SELECT path, file_name, archive_key, archive_class FROM archives
