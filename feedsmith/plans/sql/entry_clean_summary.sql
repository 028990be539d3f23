SELECT count(DISTINCT item_id) AS entities, count(*) AS measurements, min(date) AS first_date, max(date) AS last_date
FROM clean
