SELECT experiment_path, bin_x, bin_y, count(*) AS n_transcripts
FROM {{binned_transcripts}} WHERE bin_x IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
