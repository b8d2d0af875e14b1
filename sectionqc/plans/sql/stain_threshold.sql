WITH histogram AS (
    SELECT experiment_path, b, count(*) AS n
    FROM (SELECT * EXCLUDE (z_plane, brightness), max(brightness) AS b FROM {{stain_pixels}} GROUP BY ALL)
    GROUP BY ALL
), splits AS (
    SELECT t.experiment_path, t.b, sum(o.n) AS n_all, sum(o.n) FILTER (o.b > t.b) AS n_above,
           pow(sum(o.n * o.b) FILTER (o.b > t.b) * n_all - sum(o.n * o.b) * n_above, 2) / (n_above * (n_all - n_above)) AS score
    FROM histogram t JOIN histogram o ON o.experiment_path = t.experiment_path
    GROUP BY 1, 2
)
SELECT experiment_path, n_all::BIGINT AS n_pixels, if(score IS NULL, NULL, b) AS threshold,
       25 * n_above::DOUBLE AS stained_area, 100 * n_above / n_all AS stained_percent
FROM splits QUALIFY row_number() OVER (PARTITION BY experiment_path ORDER BY score DESC NULLS LAST, b) = 1
