-- The range of the band-0 data pixels under every footprint, over all sound regions.
WITH envelopes AS (
    SELECT file, idx, min(p.x) AS west, min(p.y) AS south, max(p.x) AS east, max(p.y) AS north
    FROM (SELECT file, idx, unnest(rings[1]) AS p FROM footprints)
    GROUP BY file, idx
),
sound AS (
    SELECT DISTINCT ON (region_id) *
    FROM raster_regions
    WHERE xmin < xmax AND ymin < ymax AND isfinite(xmin) AND isfinite(ymin) AND isfinite(xmax) AND isfinite(ymax)
      AND n_cols > 0 AND n_rows > 0
      AND list_bool_and([coalesce(len(band), 0) = n_cols::BIGINT * n_rows FOR band IN bands])
),
data_pixels AS (
    SELECT region_id, k % n_cols AS c, k // n_cols AS r, value::DOUBLE AS value
    FROM (SELECT region_id, n_cols, nodata, unnest(bands[1]) AS value, unnest(range(len(bands[1]))) AS k FROM sound)
    WHERE isfinite(value) AND value IS DISTINCT FROM nodata
),
meetings AS (
    SELECT file, idx, region_id, xmin, ymax, n_cols / (xmax - xmin) AS across, n_rows / (ymax - ymin) AS down
    FROM envelopes JOIN sound ON west <= xmax AND xmin <= east AND south <= ymax AND ymin <= north
),
in_cell_units AS (
    SELECT file, idx, region_id,
           [{'x': round((p.x - xmin) * across, 8), 'y': round((ymax - p.y) * down, 8)} FOR p IN ring] AS ring
    FROM (SELECT file, idx, unnest(rings) AS ring FROM footprints) JOIN meetings USING (file, idx)
),
edges AS (
    SELECT file, idx, region_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM in_cell_units
),
candidate_columns AS (
    SELECT file, idx, region_id, unnest(range(floor(min(a.x))::BIGINT, ceil(max(a.x))::BIGINT)) AS c,
           range(floor(min(a.y))::BIGINT, ceil(max(a.y))::BIGINT) AS candidate_rows
    FROM edges
    GROUP BY file, idx, region_id
),
-- A polygon overlaps a cell if one of its edges passes through the cell, or if it surrounds the cell's middle.
overlapped AS (
    SELECT file, idx, region_id, c, r
    FROM (
        SELECT *, (b.x - a.x) * (r + 0.5 - a.y) - (b.y - a.y) * (c + 0.5 - a.x) AS side
        FROM (SELECT file, idx, region_id, c, unnest(candidate_rows) AS r FROM candidate_columns)
        JOIN edges USING (file, idx, region_id)
    )
    GROUP BY file, idx, region_id, c, r
    HAVING bool_or(least(a.x, b.x) < c + 1 AND greatest(a.x, b.x) > c
                   AND least(a.y, b.y) < r + 1 AND greatest(a.y, b.y) > r
                   AND 2 * abs(side) < abs(b.x - a.x) + abs(b.y - a.y))
        OR count(*) FILTER ((a.y > r + 0.5) != (b.y > r + 0.5) AND (side > 0) = (b.y > a.y)) % 2 = 1
)
SELECT file, idx, count(value) AS n_pixels, min(value) AS elevation_min, max(value) AS elevation_max,
       if(bool_or(met), '', 'Envelope not in RasterSource extent') AS errors
FROM envelopes
LEFT JOIN (SELECT DISTINCT file, idx, true AS met FROM meetings) USING (file, idx)
LEFT JOIN (SELECT file, idx, value FROM overlapped JOIN data_pixels USING (region_id, c, r)) USING (file, idx)
GROUP BY file, idx
