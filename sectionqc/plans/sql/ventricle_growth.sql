WITH cells AS (
    SELECT experiment_path, bin_x, bin_y, count(*) AS n_markers, count(*) >= 3 AS is_source
    FROM {{binned_transcripts}} WHERE bin_x IS NOT NULL AND feature_name IN {{marker_genes}} GROUP BY ALL
), moves AS {{neighbour_steps}}
SELECT experiment_path, bin_x, bin_y, n_markers, n_steps FROM {{walked_bins}} WHERE n_steps IS NOT NULL
