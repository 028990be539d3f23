SELECT t.source_file, k.period_key, count(*) AS valid_rows,
       count_if(t.date < CAST(k.period_key AS BIGINT)) AS late_rows, min(t.date) AS earliest_date
FROM tagged t
JOIN landed_files l ON t.file_id = l.file_id
JOIN file_period_keys k ON l.file_name = k.file_name
WHERE t.reason IS NULL AND regexp_full_match(k.period_key, '[0-9]{6}')
GROUP BY t.source_file, k.period_key
HAVING count_if(t.date < CAST(k.period_key AS BIGINT)) > 0
