"""DuckDB reference queries for the amplitude band jobs. Tests compare the job output against them."""

RENDER_BANDS = """
WITH lines AS (
    SELECT DISTINCT scene_name, band, y,
           [least(255, greatest(0, (255 * ifnull(v, 0)::BIGINT + 500) // 1000)) FOR v IN ifnull(samples, [])] AS grey
    FROM band_lines
),
sizes AS (SELECT scene_name, band, max(y) + 1 AS height, max(len(grey))::INT AS width FROM lines GROUP BY ALL),
filled AS (
    SELECT scene_name, band, height, width, y, list_resize(coalesce(grey, []), width, 0) AS grey
    FROM (SELECT *, unnest(range(height)) AS y FROM sizes WHERE width > 0) LEFT JOIN lines USING (scene_name, band, y)
)
SELECT scene_name, band, height, width, sum(list_sum(grey))::BIGINT AS grey_sum,
       sum(len([g FOR g IN grey IF g = 255]))::BIGINT AS white_pixels,
       sha256(unhex(string_agg(array_to_string([printf('%02x', g) FOR g IN grey], ''), '' ORDER BY y))) AS sha256
FROM filled GROUP BY 1, 2, 3, 4
"""

BAND_STRETCH_LIMITS = """
SELECT band, count(*) AS samples, count(*) FILTER (v > 1000) AS clipped,
       quantile_disc(v, 0.02) AS p02, quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.98) AS p98
FROM (SELECT band, unnest(samples) AS v FROM (SELECT DISTINCT * FROM band_lines))
WHERE v > 0 GROUP BY band
"""
