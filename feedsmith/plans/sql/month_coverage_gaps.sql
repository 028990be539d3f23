SELECT g.item_id, CAST(g.m AS DATE) AS missing_month
FROM (
  SELECT item_id, unnest(generate_series(CAST(date_trunc('month', min(date)) + INTERVAL 1 MONTH AS DATE),
                                         CAST(max(date) AS DATE), INTERVAL 1 MONTH)) AS m, max(date) AS hi
  FROM measurements_after GROUP BY item_id
) g
WHERE g.m < g.hi
  AND NOT EXISTS (SELECT 1 FROM measurements_after a WHERE a.item_id = g.item_id AND a.date = CAST(g.m AS DATE))
