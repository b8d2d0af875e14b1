SELECT experiment_path, feature_name, gene_panel, observed, total * pooled / panel_total AS expected
FROM (
    SELECT *, sum(observed) OVER (PARTITION BY experiment_path) AS total, sum(pooled) OVER (PARTITION BY experiment_path) AS panel_total
    FROM {{panel_gene_counts}}
) WHERE total * pooled >= 10 * panel_total AND 10 * observed * panel_total < total * pooled
