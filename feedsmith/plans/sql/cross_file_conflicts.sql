SELECT t.date, t.item_id, count(DISTINCT t.source_file) AS files, count(*) AS occurrences,
  count(DISTINCT t.item_index) AS distinct_values,
  min(CASE WHEN NOT isnan(t.item_index) THEN t.item_index END) AS min_index,
  max(CASE WHEN NOT isnan(t.item_index) THEN t.item_index END) AS max_index,
  any_value(k.item_index) AS kept_index
FROM tagged t JOIN kept k ON t.date = k.date AND t.item_id = k.item_id
WHERE t.reason IS NULL
GROUP BY t.date, t.item_id
HAVING count(DISTINCT t.item_index) >= 2
