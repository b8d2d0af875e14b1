WITH calls AS (
    SELECT *, qv >= cutoff AND NOT isnan(qv) AS passes FROM (SELECT *, unnest(range(0, 41, 5))::INT AS cutoff FROM transcripts)
)
SELECT experiment_path, cutoff, count(*) FILTER (passes AND is_gene) AS n_gene_calls,
       count(DISTINCT feature_name) FILTER (passes AND is_gene) AS n_genes,
       count(*) FILTER (passes AND NOT is_gene) AS n_control_calls,
       n_gene_calls / nullif(count(*) FILTER (is_gene), 0) AS kept_fraction
FROM calls GROUP BY 1, 2
