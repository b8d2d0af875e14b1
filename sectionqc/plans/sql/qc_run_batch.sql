SELECT c.request_id, if(d.experiment_path IS NULL, 'missing_transcripts', 'ok') AS status,
       c.barcode, c.experiment_id, c.species, c.instrument, c.gene_panel, d.n_genes, c.imaging_date,
       d.filtered_transcript_count,
       d.filtered_transcript_count / nullif(coalesce(a.transcripts_area, d.occupied_area), 0) AS transcript_density_um2,
       d.filtered_transcript_count / nullif(coalesce(a.transcripts_area, d.occupied_area), 0) / nullif(d.n_genes, 0)
           AS transcript_density_um2_per_gene,
       o.on_tissue_transcript_count, a.* EXCLUDE (experiment_path), {{qc_version}} AS qc_version
FROM {{experiment_catalog}} c
JOIN run_requests r ON r.request_id = c.request_id
LEFT JOIN {{transcript_density}} d ON d.experiment_path = c.experiment_path
LEFT JOIN {{region_areas}} a ON a.experiment_path = if(r.run_pixel_classification, d.experiment_path, NULL)
LEFT JOIN {{on_tissue_transcripts}} o ON o.experiment_path = a.experiment_path
