"""DuckDB reference query that counts mosaic coverage pixel by pixel. Tests compare the job's output against it."""

from tileloom.plans.tiles_sql import CURRENT_TILES

MOSAIC_COVERAGE = f"""
WITH chosen AS (SELECT mosaic_id, x, y, width, height FROM ({CURRENT_TILES})),
lines AS (SELECT *, unnest(range(y, y + height)) AS line FROM chosen),
places AS (SELECT mosaic_id, line, unnest(range(x, x + width)) AS place FROM lines),
depths AS (SELECT mosaic_id, count(*) AS depth FROM places GROUP BY mosaic_id, line, place),
counted AS (
    SELECT mosaic_id, count(*) AS covered_pixels, count(*) FILTER (depth > 1) AS overlap_pixels, max(depth) AS deepest
    FROM depths GROUP BY mosaic_id
),
sizes AS (
    SELECT mosaic_id, count(*) AS tiles, max(x + width) AS width, max(y + height) AS height FROM chosen GROUP BY 1
)
SELECT sizes.*, covered_pixels, overlap_pixels, width::BIGINT * height - covered_pixels AS uncovered_pixels,
       deepest::INT AS max_depth, uncovered_pixels = 0 AS complete
FROM sizes JOIN counted USING (mosaic_id)
"""
