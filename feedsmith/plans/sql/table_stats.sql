SELECT (SELECT count(*) FROM items_after) AS entity_rows, (SELECT count(*) FROM measurements_after) AS measurement_rows,
       (SELECT min(date) FROM measurements_after) AS first_date, (SELECT max(date) FROM measurements_after) AS last_date
