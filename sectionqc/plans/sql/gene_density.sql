SELECT experiment_path, feature_name, n_transcripts,
       n_transcripts / sum(n_transcripts) OVER (PARTITION BY experiment_path) AS share,
       rank() OVER (PARTITION BY experiment_path ORDER BY n_transcripts DESC) AS gene_rank,
       n_transcripts / nullif(transcripts_area, 0) AS density_um2
FROM {{gene_counts}} LEFT JOIN {{region_areas}} USING (experiment_path)
