SELECT experiment_path, 4 * tile_x + px // 2 AS bin_x, 4 * tile_y + py // 2 AS bin_y, avg(b) AS mean_brightness,
       min(b) AS min_brightness, max(b) AS max_brightness, max(planes)::INT AS n_planes
FROM (SELECT * EXCLUDE (z_plane, brightness), max(brightness) AS b, count(*) AS planes FROM {{stain_pixels}} GROUP BY ALL)
GROUP BY ALL
