WITH used AS (
    SELECT instrument, date_trunc('month', imaging_date)::DATE AS month_start, transcript_density_um2_per_gene AS v
    FROM qc_tracker WHERE instrument <> '' AND imaging_date IS NOT NULL AND isfinite(transcript_density_um2_per_gene)
), months AS (SELECT instrument, month_start, count(*) AS n_experiments, avg(v) AS mean_density FROM used GROUP BY ALL)
SELECT m.*, count(v) AS prior_n, avg(v) AS prior_mean, mean_density / nullif(avg(v), 0) AS ratio
FROM months m LEFT JOIN used u
  ON u.instrument = m.instrument AND date_diff('month', u.month_start, m.month_start) BETWEEN 1 AND 3
GROUP BY 1, 2, 3, 4
