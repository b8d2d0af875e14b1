WITH RECURSIVE passes AS (
    SELECT metric, species, count(*) AS n_values, 0 AS n_rounds, list(v) AS kept
    FROM {{cohort_values}} WHERE metric <> 'filtered_transcript_count' GROUP BY metric, species
    UNION ALL
    SELECT metric, species, n_values, n_rounds + 1, list_filter(kept, lambda v: abs(v - mean) <= 3 * sd)
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sd FROM passes)
    WHERE list_min(kept) < list_max(kept) AND greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * sd
)
SELECT metric, species, n_values, len(kept) AS n_kept, n_rounds, list_avg(kept) AS kept_mean,
       list_stddev_samp(kept) AS kept_sd, list_min(kept) AS kept_min, list_max(kept) AS kept_max
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY metric, species)
