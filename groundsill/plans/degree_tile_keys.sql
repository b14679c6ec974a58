-- The degree tiles that each footprint overlaps, with the paths of their terrain files.
WITH in_cell_units AS (
    SELECT file, idx, [{'x': p.x + 180, 'y': 90 - p.y} FOR p IN ring] AS ring
    FROM (SELECT file, idx, unnest(rings) AS ring FROM footprints)
),
edges AS (
    SELECT file, idx, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM in_cell_units
),
candidate_columns AS (
    SELECT file, idx, unnest(range(floor(min(a.x))::BIGINT, ceil(max(a.x))::BIGINT)) AS c,
           range(floor(min(a.y))::BIGINT, ceil(max(a.y))::BIGINT) AS candidate_rows
    FROM edges
    GROUP BY file, idx
),
-- A polygon overlaps a cell if one of its edges passes through the cell, or if it surrounds the cell's middle.
overlapped AS (
    SELECT file, idx, c, r
    FROM (
        SELECT *, (b.x - a.x) * (r + 0.5 - a.y) - (b.y - a.y) * (c + 0.5 - a.x) AS side
        FROM (SELECT file, idx, c, unnest(candidate_rows) AS r FROM candidate_columns)
        JOIN edges USING (file, idx)
    )
    GROUP BY file, idx, c, r
    HAVING bool_or(least(a.x, b.x) < c + 1 AND greatest(a.x, b.x) > c
                   AND least(a.y, b.y) < r + 1 AND greatest(a.y, b.y) > r
                   AND 2 * abs(side) < abs(b.x - a.x) + abs(b.y - a.y))
        OR count(*) FILTER ((a.y > r + 0.5) != (b.y > r + 0.5) AND (side > 0) = (b.y > a.y)) % 2 = 1
)
SELECT file, idx, c::INTEGER AS tile_col, r::INTEGER AS tile_row,
       printf('%s/%s%s%03d.hgt.gz', latitude, latitude, if(c >= 180, 'E', 'W'), abs(c - 180)) AS path
FROM (SELECT *, printf('%s%02d', if(r <= 89, 'N', 'S'), abs(89 - r)) AS latitude FROM overlapped)
