SELECT b.request_id, b.barcode, gene_panel, species, format('{:,}', filtered_transcript_count) AS filtered_text,
       coalesce(printf('%.6f', transcript_density_um2_per_gene), 'NA') AS density_text,
       damage_percent, detachment_percent, transcripts_percent, qc_output_path
FROM {{qc_run_batch}} b JOIN {{path_manifest}} p ON p.request_id = b.request_id
WHERE status = 'ok'
