SELECT experiment_path, bin_x, bin_y,
       CASE WHEN v.n_markers >= 2 THEN 'ventricle' WHEN o.n_transcripts >= 2 THEN 'transcripts'
            WHEN mean_brightness >= 60 THEN 'detachment' WHEN mean_brightness >= 20 THEN 'damage'
            ELSE 'background' END AS mask_class,
       m.mask_class AS previous_class
FROM {{stain_projection}}
LEFT JOIN {{ventricle_marker_bins}} v USING (experiment_path, bin_x, bin_y)
LEFT JOIN {{occupancy_mask}} o USING (experiment_path, bin_x, bin_y)
LEFT JOIN (SELECT DISTINCT * FROM mask_bins) m USING (experiment_path, bin_x, bin_y)
WHERE experiment_path IN (
    SELECT experiment_path FROM {{located_requests}}
    WHERE run_pixel_classification AND (force_mask OR experiment_path NOT IN (SELECT experiment_path FROM mask_bins))
)
