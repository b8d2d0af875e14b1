WITH names AS (
    SELECT file_path[:-21] AS name, size_bytes, modified_at FROM bundle_files
    WHERE ends_with(file_path, '/transcripts.parquet') AND size_bytes > 0
)
SELECT f.name AS experiment_path, n.barcode,
       CASE WHEN t.tracker_seq IS NULL THEN 'untracked'
            WHEN t.filtered_transcript_count IS NULL OR t.transcript_density_um2_per_gene IS NULL THEN 'no_transcript_metrics'
            WHEN t.damage_percent IS NULL OR t.detachment_percent IS NULL THEN 'no_mask_metrics' END AS reason,
       size_bytes, modified_at
FROM names f JOIN {{parsed_names}} n ON n.name = f.name LEFT JOIN {{leading_rows}} t ON t.barcode = n.barcode
WHERE reason IS NOT NULL
