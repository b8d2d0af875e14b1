SELECT experiment_path, feature_name, count(*) AS n_transcripts
FROM {{binned_transcripts}} WHERE feature_name IS NOT NULL GROUP BY ALL
