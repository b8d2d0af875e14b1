WITH run_requests AS (
    SELECT row_number() OVER (ORDER BY modified_at, file_path) AS request_id, file_path[:-21] AS experiment_id,
           NULL::VARCHAR AS barcode, '' AS species, '' AS gene_panel, true AS run_pixel_classification
    FROM bundle_files WHERE ends_with(file_path, '/transcripts.parquet') AND size_bytes > 0
),
stored AS (SELECT * FROM qc_tracker WHERE false),
incoming AS (SELECT *, request_id AS run_seq FROM {{qc_run_batch}} WHERE status = 'ok'),
numbers AS (SELECT 0 AS last_seq)
SELECT * FROM {{merged_tracker}}
