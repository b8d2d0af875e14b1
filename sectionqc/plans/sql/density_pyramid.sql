SELECT experiment_path, edge_um, floor(x_um / edge_um)::BIGINT AS square_x, floor(y_um / edge_um)::BIGINT AS square_y,
       count(*) AS n_transcripts, count(DISTINCT feature_name) AS n_genes, count(*) / (edge_um * edge_um) AS density_um2
FROM (SELECT *, unnest([20, 40, 80, 160, 320, 640]) AS edge_um FROM {{binned_transcripts}} WHERE bin_x IS NOT NULL)
GROUP BY 1, 2, 3, 4
