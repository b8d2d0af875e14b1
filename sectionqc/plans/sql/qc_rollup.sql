SELECT depth::INT AS depth, if(depth >= 1, coalesce(species, ''), '*') AS species,
       if(depth >= 2, coalesce(gene_panel, ''), '*') AS gene_panel, if(depth >= 3, coalesce(instrument, ''), '*') AS instrument,
       count(*) AS n_experiments, sum(filtered_transcript_count)::BIGINT AS n_transcripts,
       avg(transcript_density_um2_per_gene) FILTER (isfinite(transcript_density_um2_per_gene)) AS mean_density,
       avg(damage_percent) FILTER (isfinite(damage_percent)) AS mean_damage,
       avg(detachment_percent) FILTER (isfinite(detachment_percent)) AS mean_detachment
FROM (SELECT *, unnest(range(4)) AS depth FROM {{leading_rows}})
GROUP BY 1, 2, 3, 4
