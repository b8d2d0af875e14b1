WITH counts AS (SELECT experiment_path, count(*) AS n, count(DISTINCT feature_name) AS genes FROM {{binned_transcripts}} GROUP BY ALL),
occupied AS (SELECT experiment_path, count(*) AS bins FROM {{occupancy_mask}} GROUP BY ALL)
SELECT experiment_path, coalesce(n, 0) AS filtered_transcript_count, coalesce(genes, 0) AS n_genes,
       100 * coalesce(bins, 0)::DOUBLE AS occupied_area,
       n / nullif(occupied_area, 0) AS transcript_density_um2,
       transcript_density_um2 / nullif(genes, 0) AS transcript_density_um2_per_gene
FROM (SELECT DISTINCT experiment_path FROM transcripts)
LEFT JOIN counts USING (experiment_path) LEFT JOIN occupied USING (experiment_path)
