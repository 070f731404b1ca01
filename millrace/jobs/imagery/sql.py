"""DuckDB reference queries for the imagery jobs."""

PIXELS_CTE = """
lines AS (SELECT DISTINCT * REPLACE (acquired_at::TIMESTAMP AS acquired_at) FROM raster_rows),
pixels AS (
    SELECT * EXCLUDE (pixels), (generate_subscripts(pixels, 1) - 1)::INT AS col_no, unnest(pixels)::DOUBLE AS v
    FROM lines)"""

DENSITY_CELLS_CTE = f"""{PIXELS_CTE},
cells AS (
    SELECT scene_id, row_no, col_no, north_lat - row_no * cell_deg AS north, north - cell_deg AS south,
           west_lon + col_no * cell_deg AS west, west + cell_deg AS east, (north + south) / 2 AS center_lat,
           (west + east) / 2 AS center_lon, v AS population_density
    FROM pixels
    WHERE product = 'density' AND band = 'people' AND north_lat + west_lon + cell_deg IS NOT NULL AND v != -9999)"""

MONTHLY_VEGETATION_INDEX_SQL = f"""
WITH {PIXELS_CTE},
usable AS (
    SELECT scene_id, band, row_no, site, cloud_cover, strftime(acquired_at, '%Y-%m') AS scene_month FROM lines
    WHERE product = 'land' AND cloud_cover IS NOT NULL
      AND south_lat < -20.7 AND north_lat > -21.5 AND west_lon < 55.9 AND east_lon > 55.1),
chosen AS (
    SELECT * FROM usable
    QUALIFY scene_id = first(scene_id) OVER (PARTITION BY site, scene_month ORDER BY cloud_cover, scene_id)),
pairs AS (
    SELECT scene_id, row_no, col_no, scene_month, site,
           max(v) FILTER (band = 'red') AS red, max(v) FILTER (band = 'nir') AS nir
    FROM chosen JOIN pixels USING (scene_id, band, row_no, site)
    WHERE band IN ('red', 'nir') GROUP BY ALL HAVING count(*) = 2)
SELECT * EXCLUDE (red, nir),
       IF(nir + red != 0, floor(0.5 + 100 * greatest((nir - red) / (nir + red), 0)), NULL)::INT AS ndvi
FROM pairs"""

DENSITY_RASTER_CELLS_SQL = f"WITH {DENSITY_CELLS_CTE} SELECT * FROM cells"

DENSITY_RASTER_RECTANGLES_SQL = f"""
WITH {DENSITY_CELLS_CTE},
islands AS (
    SELECT *, col_no - row_number() OVER (PARTITION BY scene_id, row_no, population_density ORDER BY col_no) AS island
    FROM cells)
SELECT scene_id, row_no, min(col_no) AS start_col, max(col_no) + 1 AS end_col, north, south, min(west) AS west,
       max(east) AS east, population_density
FROM islands GROUP BY scene_id, row_no, north, south, population_density, island"""

RADAR_ANOMALIES_SQL = """
WITH rays AS (
    SELECT DISTINCT * FROM raster_rows
    WHERE product = 'radar' AND azimuth + beam_width + first_gate IS NOT NULL AND gate_size > 0),
nearest AS (
    SELECT base.scene_id, base.row_no, other.band, other.first_gate, other.gate_size, other.pixels,
           180 - abs(abs(base.azimuth - other.azimuth) % 360 - 180) AS gap
    FROM rays base JOIN rays other USING (scene_id) WHERE base.band = 'ref0' AND gap <= base.beam_width / 2
    QUALIFY row_number() OVER (
        PARTITION BY base.scene_id, base.row_no, other.band ORDER BY gap, other.row_no DESC) = 1),
gates AS (
    SELECT scene_id, row_no, gate_no, site, acquired_at::TIMESTAMP AS acquired_at, azimuth,
           first_gate + (gate_no + 0.5) * gate_size AS range_m, reflectivity
    FROM (SELECT *, (generate_subscripts(pixels, 1) - 1)::INT AS gate_no, unnest(pixels)::DOUBLE AS reflectivity
          FROM rays WHERE band = 'ref0')),
readings AS (
    SELECT gates.*, band, floor((range_m - first_gate) / gate_size + 0.5)::BIGINT AS place,
           IF(place >= 0, pixels[place + 1], NULL)::DOUBLE AS v
    FROM gates JOIN nearest USING (scene_id, row_no))
SELECT * EXCLUDE (band, place, v), max(v) FILTER (band = 'vel0') AS velocity,
       max(v) FILTER (band = 'ref1') AS upper_reflectivity
FROM readings GROUP BY ALL
HAVING reflectivity > 35 AND abs(velocity) < 0.5 AND reflectivity - upper_reflectivity > 20"""

LIGHTNING_PATCH_FEATURES_SQL = f"""
WITH {PIXELS_CTE},
scenes AS (
    SELECT scene_id, max(row_no) FILTER (band = 'rad') + 1 AS height, max(len(pixels)) FILTER (band = 'rad') AS width,
           lead(scene_id) OVER (PARTITION BY site ORDER BY acquired_at, scene_id) AS next_scene
    FROM lines WHERE product = 'storm' GROUP BY scene_id, site, acquired_at),
centres AS (
    SELECT *, unnest(range(33, width - 33, 2))::INT AS cx
    FROM (SELECT *, unnest(range(33, height - 33, 2))::INT AS cy FROM scenes)),
covered AS (
    SELECT centres.*, band, v, abs(row_no - cy) <= 1 AND abs(col_no - cx) <= 1 AS small
    FROM centres JOIN pixels USING (scene_id) WHERE abs(row_no - cy) <= 32 AND abs(col_no - cx) <= 32),
features AS (
    SELECT scene_id, cy, cx, next_scene,
           avg(v) FILTER (band = 'rad' AND small) AS mean_rad_small,
           max(v) FILTER (band = 'rad' AND small) AS max_rad_small,
           avg(v) FILTER (band = 'rad') AS mean_rad_big, max(v) FILTER (band = 'rad') AS max_rad_big,
           coalesce(sum(v) FILTER (band = 'ltg' AND small), 0) AS ltg_small, sum(v) FILTER (band = 'ltg') AS ltg_big
    FROM covered GROUP BY ALL)
SELECT * EXCLUDE (next_scene),
       IF(next_scene IS NULL, NULL, (
           SELECT coalesce(sum(v), 0) > 0.5 FROM pixels
           WHERE pixels.scene_id = next_scene AND band = 'ltg' AND abs(row_no - cy) <= 1 AND abs(col_no - cx) <= 1))
           AS has_ltg
FROM features WHERE ltg_big > 0.5"""

STORM_TRACK_CROPS_SQL = f"""
WITH {PIXELS_CTE},
points AS (
    SELECT DISTINCT site AS track_site, acquired_at AS track_time, track_lat, track_lon FROM lines
    WHERE product = 'storm'),
centres AS (
    SELECT scene_id, row_no, col_no, acquired_at, v, north_lat - (row_no + 0.5) * cell_deg AS lat,
           west_lon + (col_no + 0.5) * cell_deg AS lon
    FROM pixels WHERE product = 'storm' AND band = 'rad' AND v IS NOT NULL)
SELECT points.*, scene_id, row_no, col_no, sqrt(least(greatest(v * pi() * 0.3 / 663.274497, 0), 1)) AS brightness
FROM points JOIN centres ON date_trunc('hour', track_time) = date_trunc('hour', acquired_at)
WHERE lat >= track_lat - 10 AND lat < track_lat + 10 AND lon >= track_lon - 10 AND lon < track_lon + 10"""
