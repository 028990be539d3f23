WITH zip_members AS (
  SELECT r.landing_page_id, r.link_seq AS zip_seq, m.member_name
  FROM run_links r
  JOIN archives a ON a.file_name = r.file_name
  JOIN archive_members m ON m.archive_path = a.path AND m.member_name IS NOT NULL
  WHERE ends_with(r.file_name, '.zip')
),
known AS (
  SELECT r.landing_page_id, r.link_seq FROM run_links r
  WHERE r.file_name IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
     OR EXISTS (SELECT 1 FROM run_links e WHERE e.landing_page_id = r.landing_page_id
                AND e.file_name = r.file_name AND e.link_seq < r.link_seq)
     OR EXISTS (SELECT 1 FROM zip_members z WHERE z.landing_page_id = r.landing_page_id
                AND z.member_name = r.file_name AND z.zip_seq < r.link_seq)
),
covers AS (
  SELECT r.landing_page_id, r.link_seq AS zip_seq, a.archive_key AS year, c.member_key
  FROM run_links r
  JOIN archives a ON a.file_name = r.file_name
  JOIN classified_members c ON c.archive_path = a.path
  WHERE ends_with(r.file_name, '.zip') AND regexp_full_match(a.archive_key, '[0-9]{4}')
),
archived AS (
  SELECT DISTINCT r.landing_page_id, r.link_seq FROM run_links r
  JOIN covers z ON z.landing_page_id = r.landing_page_id AND z.year = substr(r.period_key, 1, 4)
               AND z.member_key = r.period_key AND z.zip_seq < r.link_seq
  WHERE regexp_full_match(r.period_key, '[0-9]{6}') OR contains(r.period_key, 'q')
)
SELECT r.landing_page_id, r.link_seq, r.origin, 'https://stats.example.org' || r.href AS url, r.file_name,
  r.period_key,
  CASE WHEN k.link_seq IS NOT NULL OR a.link_seq IS NOT NULL THEN 'skip'
       WHEN ends_with(r.file_name, '.zip') THEN 'take_zip' ELSE 'take_file' END AS action,
  CASE WHEN k.link_seq IS NOT NULL THEN 'known' WHEN a.link_seq IS NOT NULL THEN 'archived' END AS skip_reason
FROM run_links r
LEFT JOIN known k ON k.landing_page_id = r.landing_page_id AND k.link_seq = r.link_seq
LEFT JOIN archived a ON a.landing_page_id = r.landing_page_id AND a.link_seq = r.link_seq
