-- The fewest moves from each bin of `cells` to one that `is_source`, by the offsets in `moves`.
WITH RECURSIVE reached(experiment_path, bin_x, bin_y, n_steps) USING KEY (experiment_path, bin_x, bin_y) AS (
    SELECT experiment_path, bin_x, bin_y, 0 FROM cells WHERE is_source
    UNION ALL
    SELECT DISTINCT c.experiment_path, c.bin_x, c.bin_y, r.n_steps + 1
    FROM (SELECT experiment_path, bin_x + dx AS bin_x, bin_y + dy AS bin_y, n_steps FROM reached, moves) r
    JOIN cells c USING (experiment_path, bin_x, bin_y)
    ANTI JOIN recurring.reached USING (experiment_path, bin_x, bin_y)
)
SELECT * FROM cells LEFT JOIN reached USING (experiment_path, bin_x, bin_y)
