"""DuckDB reference queries that the tests use to verify the output of the tile validation job."""

CURRENT_TILES = """
WITH measured AS MATERIALIZED (SELECT * EXCLUDE (pixels), octet_length(pixels) AS bytes FROM tiles)
SELECT * FROM measured WHERE bytes = width::HUGEINT * height * 3
QUALIFY row_number() OVER (PARTITION BY mosaic_id, tile_index ORDER BY attempt DESC) = 1
"""

VALIDATE_TILES = f"""
WITH attempts AS (
    SELECT mosaic_id, tile_index, attempt, count(*) AS copies, width::BIGINT * height * 3 AS expected_bytes,
           octet_length(pixels) AS actual_bytes
    FROM tiles GROUP BY ALL
)
SELECT attempts.*, CASE WHEN actual_bytes IS NULL THEN 'no_pixels' WHEN actual_bytes != expected_bytes THEN 'wrong_size'
                        WHEN chosen.width IS NULL THEN 'superseded' ELSE 'current' END AS verdict
FROM attempts LEFT JOIN ({CURRENT_TILES}) chosen USING (mosaic_id, tile_index, attempt)
"""
