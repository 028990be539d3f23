SELECT reason, count(*) AS rows FROM quarantine GROUP BY reason
