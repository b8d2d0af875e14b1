WITH counts AS (
    SELECT t.experiment_path, count(*) AS n, count(*) FILTER (mask_class = 'transcripts') AS n_on, count(m.bin_x) AS n_masked
    FROM {{binned_transcripts}} t LEFT JOIN (SELECT DISTINCT * FROM mask_bins) m USING (experiment_path, bin_x, bin_y)
    GROUP BY ALL
), experiments AS (
    SELECT DISTINCT experiment_path, experiment_path IN (SELECT experiment_path FROM mask_bins) AS has_mask FROM transcripts
)
SELECT experiment_path, coalesce(n, 0) AS filtered_transcript_count,
       CASE WHEN has_mask THEN coalesce(n_on, 0) END AS on_tissue_transcript_count,
       CASE WHEN has_mask THEN coalesce(n_masked - n_on, 0) END AS off_tissue_count,
       CASE WHEN has_mask THEN coalesce(n - n_masked, 0) END AS unmasked_count,
       CASE WHEN has_mask THEN 100 * n_on / n END AS on_tissue_percent
FROM experiments LEFT JOIN counts USING (experiment_path)
