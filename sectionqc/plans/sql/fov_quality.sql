WITH fields AS (
    SELECT experiment_path, fov_name, count(*) AS n_calls,
           count(*) FILTER (is_gene AND qv >= 20 AND NOT isnan(qv)) AS n_filtered,
           n_filtered / n_calls AS pass_rate, avg(qv) FILTER (isfinite(qv)) AS mean_qv
    FROM transcripts WHERE fov_name IS NOT NULL GROUP BY 1, 2
)
SELECT *, median(if(n_calls >= 20, pass_rate, NULL)) OVER (PARTITION BY experiment_path) AS median_pass_rate,
       n_calls >= 20 AND pass_rate < median_pass_rate / 2 - 1e-9 AS is_poor
FROM fields
