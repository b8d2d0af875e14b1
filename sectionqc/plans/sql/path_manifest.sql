SELECT request_id, barcode, experiment_path,
       rtrim(experiment_path, '/') || '/transcripts.parquet' AS transcripts_path,
       rtrim(experiment_path, '/') || '/morphology.ome.tif' AS image_path,
       rtrim(experiment_path, '/') || '/metrics_summary.csv' AS metrics_summary_path,
       '/' || coalesce(array_to_string(list_filter(
           string_split(if(starts_with(barcode, '/'), barcode, '/lab/qc/qc_data/' || barcode), '/'),
           lambda part: part NOT IN ('', '.')), '/'), '') AS qc_output_path,
       '/lab/qc/qc_metadata_trackers/qc_metadata_tracker.csv' AS tracker_path
FROM {{located_requests}}
