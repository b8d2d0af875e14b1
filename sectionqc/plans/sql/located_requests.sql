WITH names AS (SELECT experiment_id AS name FROM run_requests)
SELECT r.* REPLACE (coalesce(r.barcode, n.barcode) AS barcode), n.path AS experiment_path, n.imaging_date
FROM run_requests r JOIN {{parsed_names}} n ON n.name = r.experiment_id
