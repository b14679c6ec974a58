-- The tiles that remain when every tile with more than 200 centres is split, down to zoom 18.
WITH centres AS (
    SELECT file, idx, (min(p.x) + max(p.x)) / 2 AS x, (min(p.y) + max(p.y)) / 2 AS y
    FROM (SELECT file, idx, unnest(rings[1]) AS p FROM footprints)
    GROUP BY file, idx
),
placed AS (
    SELECT floor((x + 180) / 360 * 262144)::INTEGER AS finest_col,
           floor((1 - asinh(tan(radians(y))) / pi()) / 2 * 262144)::INTEGER AS finest_row,
           unnest(range(19))::INTEGER AS zoom
    FROM centres
),
counts AS (
    SELECT zoom, finest_col >> (18 - zoom) AS tile_col, finest_row >> (18 - zoom) AS tile_row, count(*) AS n_footprints
    FROM placed
    WHERE finest_col < 262144 AND finest_row BETWEEN 0 AND 262143
    GROUP BY ALL
)
SELECT tile.*
FROM counts AS tile
LEFT JOIN counts AS parent
    ON parent.zoom = tile.zoom - 1 AND parent.tile_col = tile.tile_col // 2 AND parent.tile_row = tile.tile_row // 2
WHERE (tile.zoom = 0 OR parent.n_footprints > 200) AND (tile.zoom = 18 OR tile.n_footprints <= 200)
