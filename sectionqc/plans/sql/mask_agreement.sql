WITH bins AS (
    SELECT experiment_path, coalesce(mask_class IN ('transcripts', 'ventricle'), false) AS in_mask, n_transcripts IS NOT NULL AS occupied
    FROM (SELECT DISTINCT * FROM mask_bins) FULL JOIN {{occupancy_mask}} USING (experiment_path, bin_x, bin_y)
)
SELECT experiment_path, count(*) FILTER (in_mask AND occupied) AS n_both,
       count(*) FILTER (in_mask AND NOT occupied) AS n_mask_only, count(*) FILTER (occupied AND NOT in_mask) AS n_occupied_only,
       n_both / nullif(n_both + n_mask_only + n_occupied_only, 0) AS overlap
FROM bins
WHERE experiment_path IN (SELECT experiment_path FROM mask_bins INTERSECT SELECT experiment_path FROM transcripts)
GROUP BY experiment_path
