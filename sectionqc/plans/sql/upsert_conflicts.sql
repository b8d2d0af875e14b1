WITH records AS (FROM {{leading_rows}} UNION ALL BY NAME FROM {{clean_results}} WHERE barcode IS NOT NULL),
texts AS (
    SELECT run_seq, barcode, (COLUMNS('density|_area$|_percent$') + 0.0)::VARCHAR,
           COLUMNS('^(experiment_id|species|instrument|gene_panel|qc_version|n_genes|imaging_date)$|_count$')::VARCHAR
    FROM records
), cells AS (UNPIVOT texts ON COLUMNS(* EXCLUDE (run_seq, barcode)) INTO NAME field_name VALUE text)
SELECT run_seq, field_name, barcode, first_value(run_seq) OVER by_run AS kept_run_seq
FROM cells
WINDOW by_run AS (PARTITION BY barcode, field_name ORDER BY run_seq NULLS FIRST)
QUALIFY text <> first_value(text) OVER by_run
