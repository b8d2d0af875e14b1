-- Each pixel of each usable plane, with its column and row in the tile.
SELECT experiment_path, tile_x, tile_y, z_plane, i % 8 AS px, i // 8 AS py, brightness
FROM (
    SELECT *, unnest(pixels) AS brightness, generate_subscripts(pixels, 1) - 1 AS i
    FROM (SELECT DISTINCT * FROM stain_tiles WHERE len(pixels) = 64 AND list_count(pixels) = 64)
)
