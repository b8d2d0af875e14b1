SELECT metric, species, count(*) AS n_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
       stddev_samp(v) AS sd, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM {{cohort_values}} GROUP BY ALL
