SELECT experiment_path, transcript_id, feature_name, qv, x_um, y_um, z_um, fov_name FROM {{binned_transcripts}}
