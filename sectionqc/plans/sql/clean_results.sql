-- The distinct results with every empty cell as null.
SELECT DISTINCT COLUMNS('_seq$|^n_genes$|_date$|_count$'),
       nullif(COLUMNS('^(barcode|experiment_id|species|instrument|gene_panel|qc_version)$'), ''),
       CASE WHEN NOT isnan(COLUMNS('density|_area$|_percent$')) THEN COLUMNS('density|_area$|_percent$') END
FROM qc_results
