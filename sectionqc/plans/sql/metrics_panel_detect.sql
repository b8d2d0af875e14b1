WITH cells AS {{summary_cells}},
chosen AS (
    SELECT * FROM cells WHERE record_no = 1 AND text IN ('panel_design', 'panel_design_id')
    QUALIFY row_number() OVER (PARTITION BY experiment_path ORDER BY text, field_no) = 1
)
SELECT f.file_path[:-21] AS experiment_path, c.text AS source_column, coalesce(v.text, '') AS gene_panel
FROM bundle_files f
LEFT JOIN chosen c ON c.experiment_path = f.file_path[:-21]
LEFT JOIN cells v ON v.experiment_path = c.experiment_path AND v.field_no = c.field_no AND v.record_no = 2
WHERE ends_with(f.file_path, '/metrics_summary.csv')
