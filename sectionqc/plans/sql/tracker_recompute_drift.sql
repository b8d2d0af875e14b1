SELECT tracker_seq, experiment_path, t.filtered_transcript_count AS stored_count, d.filtered_transcript_count AS fresh_count,
       t.n_genes AS stored_genes, d.n_genes AS fresh_genes, fresh_count / nullif(stored_count, 0) AS count_ratio
FROM qc_tracker t JOIN {{transcript_density}} d ON string_split(experiment_path, '/')[-1] = t.experiment_id
