WITH centred AS (
    SELECT *, median(v) OVER (PARTITION BY metric, species) AS cohort_median
    FROM {{cohort_values}} WHERE metric <> 'filtered_transcript_count'
)
SELECT tracker_seq, metric, barcode, species, v AS metric_value, cohort_median,
       median(abs(v - cohort_median)) OVER (PARTITION BY metric, species) AS cohort_mad,
       0.6745 * (v - cohort_median) / nullif(cohort_mad, 0) AS score
FROM centred QUALIFY abs(score) > 3.5
