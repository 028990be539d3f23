WITH covers AS (
  SELECT r.landing_page_id, r.link_seq AS zip_seq, r.file_name AS zip_name, a.archive_key AS year, c.member_key
  FROM run_links r
  JOIN archives a ON a.file_name = r.file_name
  JOIN classified_members c ON c.archive_path = a.path
  WHERE ends_with(r.file_name, '.zip') AND regexp_full_match(a.archive_key, '[0-9]{4}')
)
SELECT r.landing_page_id, r.link_seq, r.file_name, r.period_key, arg_min(z.zip_name, z.zip_seq) AS archive_name
FROM run_links r
JOIN covers z ON z.landing_page_id = r.landing_page_id AND z.year = substr(r.period_key, 1, 4)
             AND z.member_key = r.period_key AND z.zip_seq < r.link_seq
WHERE regexp_full_match(r.period_key, '[0-9]{6}') OR contains(r.period_key, 'q')
GROUP BY r.landing_page_id, r.link_seq, r.file_name, r.period_key
