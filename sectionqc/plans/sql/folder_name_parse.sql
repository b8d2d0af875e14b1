WITH names AS (SELECT experiment_id AS name FROM run_requests)
SELECT name AS experiment_id, folder, barcode, imaging_date FROM {{parsed_names}}
