-- The offsets of a bin's eight neighbours, and which of them share a side with it.
SELECT dx, dy, dx * dy = 0 AS is_side
FROM (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)) steps(dx, dy)
