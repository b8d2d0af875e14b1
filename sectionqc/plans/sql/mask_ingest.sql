SELECT experiment_path, sum(copies)::BIGINT AS n_read, count(*) AS n_bins,
       count(*) - count(*) FILTER (mask_class IN ('transcripts', 'damage', 'detachment', 'ventricle', 'background')) AS n_rejected,
       min(bin_x) AS min_x, max(bin_x) AS max_x, min(bin_y) AS min_y, max(bin_y) AS max_y,
       (max_x - min_x + 1) * (max_y - min_y + 1) - n_bins AS n_gaps
FROM (SELECT *, count(*) AS copies FROM mask_bins GROUP BY ALL)
GROUP BY experiment_path
