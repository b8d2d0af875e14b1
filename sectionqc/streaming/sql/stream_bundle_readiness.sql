SELECT regexp_replace(file_path, '/[^/]*\z', '') AS experiment_path, min(modified_at) AS first_file_at,
       (count(*) FILTER (size_bytes > 0))::INT AS n_present, n_present = 3 AS is_ready,
       if(is_ready, max(modified_at), NULL) AS ready_at
FROM bundle_files
WHERE regexp_matches(file_path, '/(transcripts\.parquet|morphology\.ome\.tif|metrics_summary\.csv)\z')
GROUP BY 1
