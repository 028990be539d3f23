SELECT count_if(counted) AS changed_measurements FROM measurement_pairs
