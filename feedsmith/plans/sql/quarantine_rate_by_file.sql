SELECT source_file, count(*) AS rows_read,
  count_if(reason IS NOT NULL) + (SELECT count(*) FROM duplicates d WHERE d.source_file = t.source_file) AS rows_quarantined,
  (SELECT count(*) FROM duplicates d WHERE d.source_file = t.source_file) AS rows_duplicate,
  (count_if(reason IS NOT NULL) + (SELECT count(*) FROM duplicates d WHERE d.source_file = t.source_file)) / count(*) AS quarantine_rate
FROM tagged t GROUP BY source_file
