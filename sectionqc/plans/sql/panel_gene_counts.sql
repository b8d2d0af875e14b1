-- Every experiment with every gene of its panel: its own count and that of the whole panel.
WITH own AS (SELECT * FROM {{gene_counts}} JOIN {{metrics_panel_detect}} USING (experiment_path) WHERE gene_panel <> '')
SELECT experiment_path, gene_panel, feature_name, coalesce(n_transcripts, 0) AS observed, pooled
FROM (SELECT DISTINCT experiment_path, gene_panel FROM own)
JOIN (SELECT gene_panel, feature_name, sum(n_transcripts) AS pooled FROM own GROUP BY ALL) USING (gene_panel)
LEFT JOIN own USING (experiment_path, gene_panel, feature_name)
