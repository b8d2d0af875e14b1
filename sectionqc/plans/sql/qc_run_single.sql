WITH run_requests AS (
    SELECT 1 AS request_id, experiment_path AS experiment_id,
           NULL::VARCHAR AS barcode, '' AS species, '' AS gene_panel, true AS run_pixel_classification
    FROM transcripts GROUP BY experiment_path ORDER BY count(*) DESC, experiment_path LIMIT 1
)
SELECT b.* EXCLUDE (request_id, status),
       if(EXISTS (SELECT 1 FROM qc_tracker t WHERE t.barcode = b.barcode), 'matched', 'appended') AS tracker_action,
       p.qc_output_path
FROM {{qc_run_batch}} b JOIN {{path_manifest}} p ON p.request_id = b.request_id
WHERE b.status = 'ok'
