SELECT request_id, status, barcode, species, gene_panel, filtered_transcript_count, n_genes,
       transcript_density_um2_per_gene, damage_percent, detachment_percent
FROM {{qc_run_batch}}
