SELECT experiment_path, gene_panel, count(*) AS n_panel_genes, count(*) OVER (PARTITION BY gene_panel) - 1 AS n_peers,
       CASE WHEN count(DISTINCT observed) > 1 AND count(DISTINCT pooled - observed) > 1
            THEN corr(ln(1 + observed), ln(1 + pooled - observed)) END AS correlation
FROM {{panel_gene_counts}} GROUP BY experiment_path, gene_panel
