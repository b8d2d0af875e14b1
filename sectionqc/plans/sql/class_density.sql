SELECT experiment_path,
       if(mask_class IN ('transcripts', 'damage', 'detachment', 'ventricle', 'background'), mask_class, 'other') AS region,
       100 * count(DISTINCT (bin_x, bin_y))::DOUBLE AS area, count(transcript_id) AS n_transcripts,
       n_transcripts / area AS density_um2, avg(z_um) FILTER (isfinite(z_um)) AS mean_z_um
FROM (SELECT DISTINCT * FROM mask_bins) LEFT JOIN {{binned_transcripts}} USING (experiment_path, bin_x, bin_y)
GROUP BY 1, 2
