WITH needed AS (
    SELECT DISTINCT experiment_path,
           unnest(['transcripts.parquet', 'morphology.ome.tif', 'metrics_summary.csv']) AS file_name
    FROM {{located_requests}}
)
SELECT experiment_path, file_name, if(file_path IS NULL, 'MISSING', 'OK') AS flag, size_bytes
FROM needed LEFT JOIN bundle_files ON file_path = experiment_path || '/' || file_name
