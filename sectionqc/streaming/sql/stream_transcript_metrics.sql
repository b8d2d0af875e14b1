WITH molecules AS (SELECT DISTINCT * FROM transcripts),
measured AS (WITH transcripts AS (FROM molecules) FROM {{transcript_density}})
SELECT experiment_path, n_molecules, filtered_transcript_count, n_genes, occupied_area, transcript_density_um2_per_gene
FROM measured JOIN (SELECT experiment_path, count(*) AS n_molecules FROM molecules GROUP BY ALL) USING (experiment_path)
