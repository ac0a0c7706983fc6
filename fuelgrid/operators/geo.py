"""Map layers: points from cells, map centre, markers, clusters and density grids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.numbers import is_decimal_text, parse_double
from fuelgrid.operators.filters import keep_rows
from fuelgrid.sources.cells import scan_cells

POINT_MAPPING = {"lat_text": "location:latitude", "lon_text": "location:longitude"}
MAX_MERCATOR_LAT = 85.05
TILE_PX = 256
# Zoom levels rolled up from the same cells.
STEP_ZOOMS = 6


def coordinates(scanned: DataFrame, default: float | None = 0.0) -> DataFrame:
    """(id, latitude, longitude): each axis parsed on its own, ``default`` where bad or missing.

    Only a NULL id drops a row.
    """
    return (scanned.filter(F.col("id").isNotNull())
            .select("id",
                    parse_double("lat_text", default).alias("latitude"),
                    parse_double("lon_text", default).alias("longitude")))


def points_from_cells(cells: DataFrame, default: float | None = 0.0) -> DataFrame:
    """Station points from a cell table (newest coordinate cells, parsed axis by axis)."""
    return coordinates(scan_cells(cells, POINT_MAPPING), default)


def invalid_coordinates(scanned: DataFrame) -> DataFrame:
    """(id, axis, raw_value) for each non-empty coordinate text that does not parse."""
    axes = F.explode(F.array(
        F.struct(F.lit("latitude").alias("axis"), F.col("lat_text").alias("raw_value")),
        F.struct(F.lit("longitude").alias("axis"), F.col("lon_text").alias("raw_value"))))
    return (scanned.select("id", axes.alias("a"))
            .select("id", "a.axis", "a.raw_value")
            .filter((F.col("raw_value") != "") & ~is_decimal_text("raw_value")))


def geo_center(points: DataFrame) -> DataFrame:
    """Mean latitude and longitude of all points, placeholder zeros included."""
    return points.agg(F.avg("latitude").alias("avg_lat"), F.avg("longitude").alias("avg_lon"))


def geo_markers(points: DataFrame) -> DataFrame:
    """One marker per point with popup text ``ID: <id>``."""
    return points.select("id", "latitude", "longitude",
                         F.concat(F.lit("ID: "), F.col("id")).alias("popup"))


def on_globe(points: DataFrame) -> DataFrame:
    """Points with latitude in [-90, 90] and longitude in [-180, 180] (NaN and NULL excluded).

    The coordinates are usually parsed from text just before, so the rows are
    kept with ``keep_rows`` and the parsing runs once.
    """
    return keep_rows(points, F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))


def _world_px(zoom: Column) -> Column:
    return F.lit(float(TILE_PX)) * F.pow(F.lit(2.0), zoom.cast("double"))


def mercator_px(lat: Column, lon: Column, zoom: Column) -> tuple[Column, Column]:
    """Web-Mercator pixel position of a point at ``zoom``."""
    w = _world_px(zoom)
    x = (lon + F.lit(180.0)) / F.lit(360.0) * w
    phi = F.radians(F.least(F.greatest(lat, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT)))
    y = (F.lit(1.0) - F.log(F.tan(F.lit(math.pi / 4) + phi / 2)) / F.lit(math.pi)) / F.lit(2.0) * w
    return x, y


def mercator_cell(lat: Column, lon: Column, zoom: Column, cell_px: int) -> tuple[Column, Column]:
    """Web-Mercator pixel cell of a point at ``zoom``, for cells of ``cell_px`` pixels."""
    x, y = mercator_px(lat, lon, zoom)
    return F.floor(x / cell_px).cast("long"), F.floor(y / cell_px).cast("long")


def geo_clusters(points: DataFrame, zooms: Sequence[int] = (8,), cell_px: int = 80) -> DataFrame:
    """Marker clusters: points grouped into ``cell_px`` Web-Mercator cells at each zoom."""
    exploded = on_globe(points).select(
        "latitude", "longitude",
        F.explode(F.array(*[F.lit(int(z)) for z in zooms])).alias("zoom"))
    cx, cy = mercator_cell(F.col("latitude"), F.col("longitude"), F.col("zoom"), cell_px)
    return (exploded.select("zoom", cx.alias("cell_x"), cy.alias("cell_y"), "latitude", "longitude")
            .groupBy("zoom", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("latitude").alias("avg_lat"), F.avg("longitude").alias("avg_lon")))


def _merge_cells(cells: DataFrame, *keys: Column | str) -> DataFrame:
    return cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("slat").alias("slat"), F.sum("slon").alias("slon"))


def geo_cluster_levels(points: DataFrame, max_zoom: int = 18, cell_px: int = 80) -> DataFrame:
    """Clusters for every zoom 0..``max_zoom``, each coarser level merging a finer one.

    Points are reduced to the finest cells first (count and coordinate sums).
    Doubling the zoom doubles every pixel coordinate exactly, so a cell is
    its finer cell shifted right by one bit for each zoom between them.  The
    levels are rolled up in steps of ``STEP_ZOOMS``: each step starts from the
    merged cells of the step before, so fine cells are not copied for coarse levels.
    """
    cx, cy = mercator_cell(F.col("latitude"), F.col("longitude"), F.lit(max_zoom), cell_px)
    cells = _merge_cells(on_globe(points).select(
        cx.alias("cell_x"), cy.alias("cell_y"), F.lit(1).cast("long").alias("n"),
        F.col("latitude").alias("slat"), F.col("longitude").alias("slon")), "cell_x", "cell_y")
    levels = None
    for top in range(max_zoom, -1, -STEP_ZOOMS):
        if top < max_zoom:
            cells = _merge_cells(cells, *[F.shiftright(c, STEP_ZOOMS).alias(c) for c in ("cell_x", "cell_y")])
        zooms = F.explode(F.sequence(F.lit(max(0, top - STEP_ZOOMS + 1)), F.lit(top))).alias("zoom")
        step = _merge_cells(cells.select("*", zooms).select(
            "zoom", *[F.expr(f"shiftright({c}, {top} - zoom)").alias(c) for c in ("cell_x", "cell_y")],
            "n", "slat", "slon"), "zoom", "cell_x", "cell_y")
        levels = step if levels is None else levels.union(step)
    return levels.select("zoom", "cell_x", "cell_y", F.col("n").alias("count"),
                         (F.col("slat") / F.col("n")).alias("avg_lat"), (F.col("slon") / F.col("n")).alias("avg_lon"))


def geo_density(points: DataFrame, cell_deg: float = 0.0625) -> DataFrame:
    """Point counts on a regular degree grid, with intensity relative to the busiest cell.

    The busiest count is a scalar subquery over the (already small) grid.
    """
    grid = (on_globe(points)
            .select(F.floor(F.col("longitude") / cell_deg).cast("long").alias("cell_x"),
                    F.floor(F.col("latitude") / cell_deg).cast("long").alias("cell_y"))
            .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("count")))
    busiest = grid.agg(F.max("count")).scalar()
    return grid.withColumn("intensity", F.col("count").cast("double") / busiest.cast("double"))


def heat_surface(points: DataFrame, zoom: int = 8, reach_px: int = 40, cell_px: int = 20) -> DataFrame:
    """Smoothed heat map: every point warms the cells whose centre is nearer than ``reach_px`` pixels, less with distance.

    A point at distance d from a cell's centre adds (1 - (d / reach)^2)^2.  Points at one place are
    counted first, and each place spreads over a fixed number of cells around it, so nearby points are
    never paired.  ``intensity`` is relative to the hottest cell.
    """
    places = on_globe(points).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    x, y = mercator_px(F.col("latitude"), F.col("longitude"), F.lit(zoom))
    around = -(-reach_px // cell_px)
    near = lambda px: F.explode(F.sequence(F.floor(F.col(px) / cell_px) - around, F.floor(F.col(px) / cell_px) + around))
    cells = (places.select("n", x.alias("x"), y.alias("y")).withColumn("cell_x", near("x")).withColumn("cell_y", near("y")))
    off = lambda px, cell: F.col(px) - (F.col(cell) + 0.5) * cell_px
    square = (off("x", "cell_x") * off("x", "cell_x") + off("y", "cell_y") * off("y", "cell_y")) / float(reach_px * reach_px)
    heat = (cells.withColumn("d", square).where("d < 1").groupBy("cell_x", "cell_y")
            .agg(F.sum(F.col("n") * (1 - F.col("d")) * (1 - F.col("d"))).alias("heat")).where("heat >= 1e-9"))
    return heat.withColumn("intensity", F.col("heat") / heat.agg(F.max("heat")).scalar())


MAP_SCHEMA = {"layer": "string", "id": "string", "cell_x": "bigint", "cell_y": "bigint", "latitude": "double", "longitude": "double",
              "popup": "string", "count": "bigint", "intensity": "double"}


def map_layers(points: DataFrame, zoom: int = 8) -> DataFrame:
    """The data of the marker, cluster and heat maps and their common centre in one table; ``layer`` tells them apart."""
    layers = {"center": geo_center(points).withColumnsRenamed({"avg_lat": "latitude", "avg_lon": "longitude"}), "marker": geo_markers(points),
              "cluster": geo_clusters(points, (zoom,)).withColumnsRenamed({"avg_lat": "latitude", "avg_lon": "longitude"}),
              "heat": geo_density(points)}
    result = None
    for name, rows in layers.items():
        rows = rows.withColumn("layer", F.lit(name))
        part = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in MAP_SCHEMA.items()])
        result = part if result is None else result.union(part)
    return result
