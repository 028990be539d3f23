SELECT 'entity' AS table_role,
       (SELECT count(*) FROM items_after) - (SELECT count(*) FROM stored_items) AS new_rows,
       (SELECT count_if(s.item_desc <> b.item_desc) FROM stored_items s JOIN batch_items b ON s.item_id = b.item_id) AS updated_rows,
       (SELECT count(*) FROM items_after) AS rows_after
UNION ALL
SELECT 'measurement',
       (SELECT count(*) FROM measurements_after) - (SELECT count(*) FROM stored_index),
       (SELECT count_if(counted) FROM measurement_pairs),
       (SELECT count(*) FROM measurements_after)
