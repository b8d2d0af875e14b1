SELECT experiment_path, count(gene) AS n_gene_calls, count(DISTINCT gene) AS n_genes,
       count(control) AS n_control_calls, count(DISTINCT control) AS n_controls,
       n_control_calls / nullif(n_control_calls + n_gene_calls, 0) AS control_fraction,
       coalesce(n_control_calls / nullif(n_controls, 0), 0) / (n_gene_calls / nullif(n_genes, 0)) AS false_call_rate
FROM (
    SELECT experiment_path, if(qv >= 20 AND NOT isnan(qv) AND is_gene, feature_name, NULL) AS gene,
           if(qv >= 20 AND NOT isnan(qv) AND NOT is_gene, feature_name, NULL) AS control
    FROM transcripts
) GROUP BY experiment_path
