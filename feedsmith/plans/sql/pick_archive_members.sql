SELECT m.archive_path, m.member_pos, m.member_name,
  CASE WHEN ends_with(lower(m.member_name), '.zip') THEN 'skip_nested'
       WHEN m.member_name IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
         OR m.member_name IN (SELECT file_name FROM landed_files WHERE archive_path IS NULL AND file_name IS NOT NULL)
         THEN 'skip_known'
       WHEN row_number() OVER (PARTITION BY m.member_name ORDER BY m.archive_path, m.member_pos NULLS LAST) = 1 THEN 'extract'
       ELSE 'skip_repeat' END AS action
FROM archive_members m WHERE m.member_name IS NOT NULL
