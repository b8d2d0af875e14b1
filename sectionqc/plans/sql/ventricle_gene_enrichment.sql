WITH genes AS (
    SELECT feature_name, count(*) FILTER (mask_class = 'ventricle') AS n_ventricle,
           count(*) FILTER (mask_class = 'transcripts') AS n_tissue
    FROM {{binned_transcripts}} JOIN (SELECT DISTINCT * FROM mask_bins) USING (experiment_path, bin_x, bin_y)
    WHERE feature_name IS NOT NULL AND mask_class IN ('ventricle', 'transcripts') GROUP BY ALL
)
SELECT *, ((n_ventricle + 1) / (sum(n_ventricle) OVER () + 1)) / ((n_tissue + 1) / (sum(n_tissue) OVER () + 1)) AS enrichment,
       feature_name IN {{marker_genes}} AS is_marker
FROM genes
