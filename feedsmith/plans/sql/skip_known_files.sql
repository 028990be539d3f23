WITH zip_members AS (
  SELECT r.landing_page_id, r.link_seq AS zip_seq, m.member_name
  FROM run_links r
  JOIN archives a ON a.file_name = r.file_name
  JOIN archive_members m ON m.archive_path = a.path AND m.member_name IS NOT NULL
  WHERE ends_with(r.file_name, '.zip')
)
SELECT r.landing_page_id, r.link_seq, r.file_name,
  CASE WHEN r.file_name IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
       THEN 'ledger' ELSE 'run' END AS source
FROM run_links r
WHERE r.file_name IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
   OR EXISTS (SELECT 1 FROM run_links e WHERE e.landing_page_id = r.landing_page_id
              AND e.file_name = r.file_name AND e.link_seq < r.link_seq)
   OR EXISTS (SELECT 1 FROM zip_members z WHERE z.landing_page_id = r.landing_page_id
              AND z.member_name = r.file_name AND z.zip_seq < r.link_seq)
