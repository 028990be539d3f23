SELECT g.file_name, g.times_recorded,
  EXISTS (SELECT 1 FROM landed_files l WHERE l.file_name = g.file_name) AS on_disk,
  (SELECT count(DISTINCT n) FROM (SELECT file_name AS n FROM file_ledger UNION SELECT file_name FROM landed_files) u
     WHERE lower(u.n) = lower(g.file_name)) > 1 AS case_variant,
  g.first_recorded, g.last_recorded
FROM (SELECT file_name, count(*) AS times_recorded, min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
      FROM file_ledger GROUP BY file_name) g
