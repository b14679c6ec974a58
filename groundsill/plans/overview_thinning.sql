-- The 100 largest footprints of every map tile of zooms 10 to 14.
WITH projected AS (
    SELECT file, idx, is_shell, latitude,
           [{'x': (p.x + 180) / 360, 'y': (1 - asinh(tan(radians(p.y))) / pi()) / 2} FOR p IN ring] AS ring
    FROM (
        SELECT file, idx, unnest(rings) AS ring, unnest(range(len(rings))) = 0 AS is_shell,
               (list_min([p.y FOR p IN rings[1]]) + list_max([p.y FOR p IN rings[1]])) / 2 AS latitude
        FROM footprints
    )
),
ring_areas AS (
    SELECT *, abs(list_sum([
        (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[1].y) - (ring[i + 1].x - ring[1].x) * (ring[i].y - ring[1].y)
        FOR i IN range(1, len(ring))
    ])) / 2 * (2 * pi() * 6378137 * cos(radians(latitude))) ^ 2 AS area
    FROM projected
),
areas AS (
    SELECT file, idx, floor(sum(if(is_shell, area, -area)) + 0.5)::BIGINT AS area_m2 FROM ring_areas GROUP BY file, idx
),
in_cell_units AS (
    SELECT file, idx, zoom, [{'x': round(p.x * 2 ^ zoom, 9), 'y': round(p.y * 2 ^ zoom, 9)} FOR p IN ring] AS ring
    FROM (SELECT *, unnest(range(10, 15))::INTEGER AS zoom FROM projected)
),
edges AS (
    SELECT file, idx, zoom, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM in_cell_units
),
candidate_columns AS (
    SELECT file, idx, zoom, unnest(range(floor(min(a.x))::BIGINT, ceil(max(a.x))::BIGINT)) AS c,
           range(floor(min(a.y))::BIGINT, ceil(max(a.y))::BIGINT) AS candidate_rows
    FROM edges
    GROUP BY file, idx, zoom
),
-- A polygon overlaps a cell if one of its edges passes through the cell, or if it surrounds the cell's middle.
overlapped AS (
    SELECT file, idx, zoom, c, r
    FROM (
        SELECT *, (b.x - a.x) * (r + 0.5 - a.y) - (b.y - a.y) * (c + 0.5 - a.x) AS side
        FROM (SELECT file, idx, zoom, c, unnest(candidate_rows) AS r FROM candidate_columns)
        JOIN edges USING (file, idx, zoom)
    )
    GROUP BY file, idx, zoom, c, r
    HAVING bool_or(least(a.x, b.x) < c + 1 AND greatest(a.x, b.x) > c
                   AND least(a.y, b.y) < r + 1 AND greatest(a.y, b.y) > r
                   AND 2 * abs(side) < abs(b.x - a.x) + abs(b.y - a.y))
        OR count(*) FILTER ((a.y > r + 0.5) != (b.y > r + 0.5) AND (side > 0) = (b.y > a.y)) % 2 = 1
)
SELECT zoom, c::INTEGER AS tile_col, r::INTEGER AS tile_row,
       (row_number() OVER (tile ORDER BY area_m2 DESC, file, idx))::INTEGER AS rank,
       file, idx, area_m2, count(*) OVER tile AS n_candidates
FROM overlapped JOIN areas USING (file, idx)
WHERE r >= 0 AND r < 2 ^ zoom
WINDOW tile AS (PARTITION BY zoom, c, r)
QUALIFY rank <= 100
