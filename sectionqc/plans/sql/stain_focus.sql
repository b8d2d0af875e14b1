WITH planes AS (
    SELECT experiment_path, tile_x, tile_y, z_plane AS best_plane,
           list_sum(list_transform(range(1, 65), lambda i:
               if(i % 8 = 0, 0, pow(pixels[i] - pixels[i + 1], 2)) + if(i > 56, 0, pow(pixels[i] - pixels[i + 8], 2))
           ))::BIGINT AS sharpness,
           list_avg(pixels) AS mean_brightness
    FROM stain_tiles WHERE len(pixels) = 64 AND list_count(pixels) = 64
), best AS (
    SELECT * FROM planes
    QUALIFY row_number() OVER (PARTITION BY experiment_path, tile_x, tile_y ORDER BY sharpness DESC, best_plane) = 1
)
SELECT *, mean_brightness >= 60
          AND sharpness < median(if(mean_brightness >= 60, sharpness, NULL)) OVER (PARTITION BY experiment_path) / 4 AS is_blurred
FROM best
