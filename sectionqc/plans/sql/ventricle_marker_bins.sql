SELECT experiment_path, bin_x, bin_y, count(gene) AS n_markers, count(DISTINCT gene) AS n_marker_genes,
       count(*) AS n_transcripts, count(gene) / count(*) AS marker_fraction
FROM {{binned_transcripts}} LEFT JOIN {{marker_genes}} ON gene = feature_name
WHERE bin_x IS NOT NULL
GROUP BY ALL HAVING count(gene) >= 2
