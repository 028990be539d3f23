WITH newest AS (
  SELECT make_date(CAST(date // 100 AS INTEGER), CAST(date % 100 AS INTEGER), 1) AS date,
         item_id, CAST(item_index AS FLOAT) AS item_index
  FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.date, t.item_id
                                   ORDER BY l.modified_at DESC, t.file_id, t.row_num) AS place
    FROM tagged t JOIN landed_files l ON l.file_id = t.file_id
    WHERE t.reason IS NULL
  ) WHERE place = 1
)
SELECT date, item_id, item_index FROM stored_index s
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.date = s.date AND n.item_id = s.item_id)
UNION ALL SELECT date, item_id, item_index FROM newest
