SELECT tracker_seq, metric, species, v AS metric_value, count(*) OVER (PARTITION BY metric, species) AS cohort_n,
       100 * cume_dist() OVER (PARTITION BY metric, species ORDER BY v) AS percentile
FROM {{cohort_values}} WHERE metric <> 'filtered_transcript_count'
