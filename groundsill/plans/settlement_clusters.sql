-- The groups of footprints that steps of at most 50 m between centres connect.
WITH RECURSIVE centres AS (
    SELECT file, idx, (min(p.x) + max(p.x)) / 2 AS x, (min(p.y) + max(p.y)) / 2 AS y
    FROM (SELECT file, idx, unnest(rings[1]) AS p FROM footprints)
    GROUP BY file, idx
),
nodes AS (
    SELECT *, row_number() OVER (ORDER BY file, idx) AS node FROM centres
),
links AS MATERIALIZED (
    SELECT a.node AS here, b.node AS there
    FROM nodes AS a JOIN nodes AS b ON b.y BETWEEN a.y - 0.0005 AND a.y + 0.0005
    WHERE sin(radians(b.y - a.y) / 2) ^ 2 + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2
          <= sin(50 / 6378137 / 2) ^ 2
),
reached(root, node) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT root, there FROM reached JOIN links ON here = node AND there > root
),
members AS (
    SELECT node, min(root) AS root FROM reached GROUP BY node
)
SELECT own.file, own.idx, least_key.file AS root_file, least_key.idx AS root_idx,
       count(*) OVER (PARTITION BY root) AS n_members
FROM members JOIN nodes AS own ON own.node = members.node JOIN nodes AS least_key ON least_key.node = members.root
