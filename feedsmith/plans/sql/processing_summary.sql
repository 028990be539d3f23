SELECT (SELECT count(*) FROM data_files) AS files_seen,
       (SELECT count(*) FROM data_files) - (SELECT count(*) FROM data_files f WHERE f.header IS NULL
          OR f.file_id IN (SELECT file_id FROM header_missing WHERE len(missing) > 0)) AS files_succeeded,
       (SELECT count(*) FROM data_files f WHERE f.header IS NULL
          OR f.file_id IN (SELECT file_id FROM header_missing WHERE len(missing) > 0)) AS files_failed,
       (SELECT count(*) FROM staged) AS rows_read,
       (SELECT count(*) FROM clean) AS rows_retained,
       (SELECT count(*) FROM quarantine) AS rows_quarantined
