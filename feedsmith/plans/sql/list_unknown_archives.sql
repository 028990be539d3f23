SELECT CAST(row_number() OVER (ORDER BY archive_key) AS INTEGER) AS pos, archive_key
FROM (SELECT DISTINCT archive_key FROM archives WHERE archive_class = 'unknown')
