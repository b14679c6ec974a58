-- The footprints that have the same set of edges as another, and the least key among those that do.
WITH edges AS (
    SELECT file, idx, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT file, idx, unnest(rings) AS ring FROM footprints)
),
shapes AS (
    SELECT file, idx, list_sort(list([least(a, b), greatest(a, b)])) AS shape
    FROM edges
    WHERE a != b
    GROUP BY file, idx
)
SELECT file, idx, first(file) OVER copies AS keep_file, first(idx) OVER copies AS keep_idx,
       count(*) OVER (PARTITION BY shape) AS n_copies
FROM shapes
WINDOW copies AS (PARTITION BY shape ORDER BY file, idx)
QUALIFY n_copies > 1
