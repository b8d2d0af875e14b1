WITH firsts AS (
    SELECT experiment_id, qc_version, arg_min(filtered_transcript_count, run_seq) AS n FROM qc_results
    WHERE experiment_id <> '' AND qc_version <> '' AND filtered_transcript_count > 0 GROUP BY ALL
)
SELECT a.qc_version AS version_a, b.qc_version AS version_b, count(*) AS n_experiments,
       geomean(b.n / a.n) AS mean_ratio, min(b.n / a.n) AS min_ratio, max(b.n / a.n) AS max_ratio
FROM firsts a JOIN firsts b ON a.experiment_id = b.experiment_id AND a.qc_version < b.qc_version
GROUP BY ALL
