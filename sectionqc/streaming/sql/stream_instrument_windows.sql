SELECT coalesce(instrument, '') AS instrument, finished_at::DATE - days_back::INT AS window_start, count(*) AS n_runs,
       sum(filtered_transcript_count)::BIGINT AS n_transcripts,
       avg(transcript_density_um2_per_gene) FILTER (isfinite(transcript_density_um2_per_gene)) AS mean_density,
       max(damage_percent) FILTER (isfinite(damage_percent)) AS max_damage
FROM (SELECT *, unnest(range(7)) AS days_back FROM (SELECT DISTINCT * FROM qc_results))
GROUP BY 1, 2
