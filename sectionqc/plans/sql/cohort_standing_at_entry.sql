SELECT tracker_seq, species, count(*) OVER history AS history_n, avg(v) OVER history AS history_mean,
       if(history_n > 1 AND min(v) OVER history = max(v) OVER history, 0, stddev_samp(v) OVER history) AS history_sd,
       (v - history_mean) / nullif(history_sd, 0) AS z_score
FROM {{cohort_values}} WHERE metric = 'transcript_density_um2_per_gene'
WINDOW history AS (PARTITION BY species ORDER BY tracker_seq)
