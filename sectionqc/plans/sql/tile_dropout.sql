WITH tiles AS (
    SELECT experiment_path, floor(bin_x / 4)::BIGINT AS tile_x, floor(bin_y / 4)::BIGINT AS tile_y,
           count(DISTINCT (bin_x, bin_y)) AS n_bins, count(transcript_id) AS calls
    FROM (SELECT DISTINCT * FROM mask_bins WHERE mask_class = 'transcripts')
    LEFT JOIN {{binned_transcripts}} USING (experiment_path, bin_x, bin_y)
    GROUP BY ALL HAVING n_bins >= 4
)
SELECT t.experiment_path, t.tile_x, t.tile_y, t.n_bins, t.calls / (100 * t.n_bins) AS density_um2,
       sum(o.calls) / (100 * sum(o.n_bins)) AS neighbour_density_um2,
       coalesce(4 * t.calls * sum(o.n_bins) < sum(o.calls) * t.n_bins, false) AS is_dropout
FROM tiles t LEFT JOIN tiles o
  ON o.experiment_path = t.experiment_path AND greatest(abs(o.tile_x - t.tile_x), abs(o.tile_y - t.tile_y)) = 1
GROUP BY t.experiment_path, t.tile_x, t.tile_y, t.n_bins, t.calls
