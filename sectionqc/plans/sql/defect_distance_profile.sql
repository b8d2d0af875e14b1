WITH cells AS (
    SELECT DISTINCT experiment_path, bin_x, bin_y, mask_class <> 'transcripts' AS is_source
    FROM mask_bins WHERE mask_class IN ('transcripts', 'damage', 'detachment')
), moves AS (SELECT * FROM {{neighbour_steps}} WHERE is_side)
SELECT experiment_path, coalesce(n_steps, -1) AS n_steps, count(DISTINCT (bin_x, bin_y)) AS n_bins,
       count(transcript_id) AS n_transcripts, n_transcripts / (100 * n_bins) AS density_um2
FROM {{walked_bins}} LEFT JOIN {{binned_transcripts}} USING (experiment_path, bin_x, bin_y)
WHERE NOT is_source GROUP BY 1, 2
