SELECT barcode, experiment_path, count(*) OVER (PARTITION BY barcode) AS n_paths,
       count(*) AS n_requests, min(request_id) AS first_request_id,
       min(request_id) = min(min(request_id)) OVER (PARTITION BY barcode) AS is_first
FROM {{located_requests}}
GROUP BY barcode, experiment_path
QUALIFY n_paths > 1
