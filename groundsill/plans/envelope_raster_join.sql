-- For each footprint, the regions whose extent has a point in common with its envelope.
WITH envelopes AS (
    SELECT file, idx, min(p.x) AS west, min(p.y) AS south, max(p.x) AS east, max(p.y) AS north
    FROM (SELECT file, idx, unnest(rings[1]) AS p FROM footprints)
    GROUP BY file, idx
),
extents AS (
    SELECT DISTINCT region_id, xmin, ymin, xmax, ymax
    FROM raster_regions
    WHERE xmin < xmax AND ymin < ymax AND isfinite(xmin) AND isfinite(ymin) AND isfinite(xmax) AND isfinite(ymax)
)
SELECT file, idx, count(*) AS n_regions, list(region_id ORDER BY region_id) AS region_ids
FROM envelopes JOIN extents ON west <= xmax AND xmin <= east AND south <= ymax AND ymin <= north
GROUP BY file, idx
