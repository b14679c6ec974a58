-- The zoom-10 tiles that hold at least 0.5% of all footprint centres.
WITH centres AS (
    SELECT file, idx, (min(p.x) + max(p.x)) / 2 AS x, (min(p.y) + max(p.y)) / 2 AS y
    FROM (SELECT file, idx, unnest(rings[1]) AS p FROM footprints)
    GROUP BY file, idx
),
placed AS (
    SELECT floor((x + 180) / 360 * 1024)::INTEGER AS tile_col,
           floor((1 - asinh(tan(radians(y))) / pi()) / 2 * 1024)::INTEGER AS tile_row
    FROM centres
)
SELECT tile_col, tile_row, count(*) AS n_footprints
FROM placed
WHERE tile_col < 1024 AND tile_row BETWEEN 0 AND 1023
GROUP BY tile_col, tile_row
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
