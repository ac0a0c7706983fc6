"""Nearest neighbours on the sphere, without comparing all pairs."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelgrid.functions.numbers import parse_double
from fuelgrid.operators.filters import filter_ev
from fuelgrid.operators.geo import POINT_MAPPING, on_globe
from fuelgrid.session import stored
from fuelgrid.sources.cells import scan_cells

EARTH_RADIUS_KM = 6371.0
#: Edge of the smallest cubes that are searched, and how much wider each next size is.
SMALLEST_CUBE_KM = 0.05
GROWTH = 4
#: Rows looked at before and after a place on the curve.
NEIGHBOURS_ON_CURVE = 8


def electric_points(cells: DataFrame, code: str = "elec") -> DataFrame:
    """(id, latitude, longitude) of the electric stations whose newest coordinates are valid; others give no point."""
    scanned = filter_ev(scan_cells(cells, {"fuel": "fuel:fuel_type_code", **POINT_MAPPING}), code)
    return on_globe(scanned.select("id", parse_double("lat_text", None).alias("latitude"),
                                   parse_double("lon_text", None).alias("longitude")))


def _cube(level: Column | int, *at: Column) -> Column:
    """A number for the cube of a level that holds a point; cubes that happen to share one only cost comparisons."""
    edge = F.lit(SMALLEST_CUBE_KM / EARTH_RADIUS_KM) * F.pow(F.lit(float(GROWTH)), level)
    return F.xxhash64(F.lit(level) if isinstance(level, int) else level, *[F.floor(c / edge).cast("long") for c in at])


def _curve_position() -> Column:
    """Position on a curve through space (Z-order) on which close points mostly lie close together."""
    steps = [F.floor((F.col(c) + 1) * ((1 << 20) - 1)).cast("long") for c in "xyz"]
    return sum((F.shiftleft(F.shiftright(steps[axis], bit).bitwiseAND(F.lit(1).cast("long")), 3 * bit + axis)
                for bit in range(21) for axis in range(3)), F.lit(0).cast("long"))


def _add_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``reach``, the distance to the nearest of the rows just before and after: no nearest place lies farther away."""
    for batch in batches:
        at = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in "xyz"])
        reach = np.full(len(at), np.inf)
        for step in range(1, min(NEIGHBOURS_ON_CURVE + 1, len(at))):
            chord = np.sqrt(((at[step:] - at[:-step]) ** 2).sum(axis=1))
            reach[step:] = np.fmin(reach[step:], chord)
            reach[:-step] = np.fmin(reach[:-step], chord)
        # A little more, so that rounding never excludes the place that gave the distance; 2 is the whole globe.
        yield batch.append_column("reach", pa.array(np.minimum(reach, 2.0) * (1 + 1e-9) + 1e-15))


def with_reach(places: DataFrame) -> DataFrame:
    """Sort places (x, y, z on the unit sphere) along the curve and add the ``reach`` of each."""
    curve = places.withColumn("_position", _curve_position()).repartitionByRange("_position").sortWithinPartitions("_position").drop("_position")
    return curve.mapInArrow(_add_reach, T.StructType([*places.schema, T.StructField("reach", T.DoubleType())]))


def candidate_pairs(places: DataFrame) -> DataFrame:
    """(place, chord, other): the other places in the reach of every place that holds one point."""
    level = F.greatest(F.lit(0), F.ceil(F.log(F.col("reach") * (2.01 * EARTH_RADIUS_KM / SMALLEST_CUBE_KM)) / math.log(GROWTH))).cast("int")
    open_places = places.where("place = last").withColumn("level", level)
    levels = sorted(r.level for r in open_places.select("level").distinct().collect())  # about ten sizes at most
    corners = F.array(*[_cube(F.col("level"), *[F.col(c) + s * F.col("reach") for c, s in zip("xyz", signs)])
                        for signs in itertools.product((-1, 1), repeat=3)])
    asked = open_places.select("place", "x", "y", "z", "reach", F.explode(F.array_distinct(corners)).alias("cube"))
    cubes = F.array(*[_cube(n, *[F.col(c) for c in "xyz"]) for n in levels]) if levels else F.array().cast("array<long>")
    known = places.select(F.col("place").alias("other"), *[F.col(c).alias(f"o{c}") for c in "xyz"], F.explode(cubes).alias("cube"))
    chord = F.sqrt(sum((F.col(c) - F.col(f"o{c}")) * (F.col(c) - F.col(f"o{c}")) for c in "xyz"))
    pairs = known.join(asked, (known["cube"] == asked["cube"]) & (F.col("place") != F.col("other")) & (chord <= F.col("reach")))
    return pairs.select("place", chord.alias("chord"), "other")


def nearest_neighbours(points: DataFrame) -> DataFrame:
    """(id, nearest_id, distance_km): for every point of (id, latitude, longitude), the nearest other one.

    Points become unit vectors, so neither the poles nor the 180th meridian are special.  Sorted along a
    space-filling curve, each place finds some near place among the rows around it; the nearest
    one can't lie farther away.  That reach is small where places are dense and large where they are sparse, and it chooses the
    size of the cubes in which a place looks for others: at least two reaches wide, so that eight cubes at most
    hold all candidates and an ordinary join by cube finds them.  The places compared thus grow with the number of places,
    not with its square.  Points with equal coordinates
    are one place and each other's neighbours at distance 0, so a crowded place costs one row.

    Among neighbours at the same distance any may be named.  A single point has none: NULL and NULL.
    """
    # Adding 0.0 makes -0.0 and 0.0 one coordinate.
    points = stored(points.select("id", *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")]), "points")
    at = ["latitude", "longitude"]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = points.groupBy(*at).agg(F.min("id").alias("place"), F.max("id").alias("last")).select(
        *at, "place", "last", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    places = stored(with_reach(places), "places")
    found = (candidate_pairs(places).groupBy("place").agg(F.min(F.struct("chord", F.col("other").alias("nearest"))).alias("found"))
             .select("place", "found.chord", "found.nearest"))
    shared = F.col("place") != F.col("last")
    arc = 2 * EARTH_RADIUS_KM * F.asin(F.when(F.col("chord") < 2, F.col("chord") / 2).when(F.col("chord") >= 2, 1.0))
    around = places.join(found, "place", "left").select(*at, "place", "last", F.col("nearest"), arc.alias("arc"))
    return points.join(around, at).select(
        "id", F.when(shared, F.when(F.col("id") == F.col("place"), F.col("last")).otherwise(F.col("place"))).otherwise(F.col("nearest")).alias("nearest_id"),
        F.when(shared, F.lit(0.0)).otherwise(F.col("arc")).alias("distance_km"))
