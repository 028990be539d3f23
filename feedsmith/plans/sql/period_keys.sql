SELECT file_name, period_key FROM file_period_keys
