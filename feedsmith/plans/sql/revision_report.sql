SELECT date, item_id, old_index, new_index, CAST(new_index AS DOUBLE) - CAST(old_index AS DOUBLE) AS delta, counted
FROM measurement_pairs
WHERE NOT ((old_index IS NOT DISTINCT FROM new_index) OR (isnan(old_index) AND isnan(new_index)))
