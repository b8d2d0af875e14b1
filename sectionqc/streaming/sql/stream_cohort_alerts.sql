WITH limits AS (
    SELECT metric, species,
           list(v ORDER BY v)[if(metric LIKE '%percent', -1, 1) * ceil(count(*) / 20)::INT] AS limit_value
    FROM {{cohort_values}} GROUP BY metric, species HAVING count(*) >= 20
), arrived AS (
    SELECT DISTINCT run_seq, barcode, species,
           unnest(['transcript_density_um2_per_gene', 'damage_percent', 'detachment_percent']) AS metric,
           unnest([transcript_density_um2_per_gene, damage_percent, detachment_percent]) AS metric_value
    FROM qc_results
)
SELECT run_seq, metric, barcode, species, metric_value, limit_value
FROM arrived JOIN limits USING (metric, species)
WHERE isfinite(metric_value) AND if(metric LIKE '%percent', metric_value > limit_value, metric_value < limit_value)
