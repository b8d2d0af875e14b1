WITH calls AS (SELECT DISTINCT * FROM {{binned_transcripts}} WHERE bin_x IS NOT NULL)
SELECT a.experiment_path, a.transcript_id AS id_a, b.transcript_id AS id_b, a.feature_name,
       sqrt(pow(a.x_um - b.x_um, 2) + pow(a.y_um - b.y_um, 2)) AS distance_um
FROM calls a JOIN calls b
  ON a.experiment_path = b.experiment_path AND a.feature_name = b.feature_name
 AND a.fov_name <> b.fov_name AND a.transcript_id < b.transcript_id
WHERE distance_um <= 0.5
