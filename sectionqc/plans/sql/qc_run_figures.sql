WITH marks AS (
    SELECT b.request_id, b.barcode, b.species,
           unnest(['transcript_density_um2_per_gene', 'damage_percent', 'detachment_percent']) AS metric,
           unnest([transcript_density_um2_per_gene, damage_percent, detachment_percent]) AS marker_value,
           unnest([true, run_pixel_classification AND damage_percent IS NOT NULL, run_pixel_classification]) AS is_shown
    FROM {{qc_run_batch}} b JOIN run_requests r ON r.request_id = b.request_id
    WHERE status = 'ok' AND plot_figures
), shown AS (
    SELECT *, unnest(if(metric LIKE '%percent' AND species IN ('mouse', 'human', 'macaque', 'marmoset'),
                        [species], ['mouse', 'human', 'macaque', 'marmoset'])) AS cohort
    FROM marks WHERE is_shown
), history AS (
    SELECT species AS cohort,
           unnest(['transcript_density_um2_per_gene', 'damage_percent', 'detachment_percent']) AS metric,
           unnest([transcript_density_um2_per_gene, damage_percent, detachment_percent]) AS v
    FROM {{qc_run_to_tracker}}
), extents AS (
    SELECT cohort, metric, count(*) AS n, min(v) AS cohort_min, max(v) AS cohort_max
    FROM history WHERE isfinite(v) GROUP BY ALL
)
SELECT request_id, metric, cohort, barcode, marker_value, coalesce(title, metric) AS title,
       coalesce(n, 0) AS cohort_n, cohort_min, cohort_max, coalesce(cohort_min < cohort_max, false) AS has_curve
FROM shown LEFT JOIN extents USING (cohort, metric) LEFT JOIN {{metric_titles}} USING (metric)
