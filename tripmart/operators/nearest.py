"""The nearest place of each point, found through a grid that grows until every point has one.

Positions become points of the unit sphere, where the straight distance grows
with the distance along the surface, without a seam at 180 degrees or the
poles. Space is cut into cubes. All places at most one edge away lie in the
cubes around a point, so the nearest of those is the nearest of all. Points
without any go on to larger cubes, the last of which hold the whole sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geo import EARTH_RADIUS_KM, haversine_km

#: Edges of the cubes as shares of the Earth's radius: about 13, 100, 800 km, and everything.
EDGES = (0.002, 0.016, 0.128, 2.0)


def _cube(lat: Column, lon: Column, edge: float, steps: Column | None = None) -> Column:
    """The cube a position lies in, moved by ``steps`` (an array of three whole numbers)."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return F.array(*[F.floor(x / edge).cast("int") + (0 if steps is None else steps[i]) for i, x in enumerate(axes)])


def nearest_place(points: DataFrame, places: DataFrame, within: list[str], name: str) -> DataFrame:
    """``points`` that have a place, with the nearest one's ``name`` and its ``distance_km``.

    Both tables have ``lat``, ``lon`` and the columns ``within``, which must be
    equal; ``points`` must not repeat a row. At equal distance the smallest
    ``name`` wins. Rows with a NULL position or key find nothing.
    """
    around = F.array(*[F.array(*[F.lit(k // 3 ** i % 3 - 1) for i in range(3)]) for k in range(27)])
    placed = places.select(*within, name, F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).dropna()
    left, found = points.dropna(subset=["lat", "lon", *within]), None
    for edge in EDGES:
        cubes = placed.select("*", F.explode(around).alias("_step"))
        cubes = cubes.withColumn("_cube", _cube(F.col("_lat"), F.col("_lon"), edge, F.col("_step"))).drop("_step")
        near = left.withColumn("_cube", _cube(F.col("lat"), F.col("lon"), edge)).join(cubes, [*within, "_cube"], "left")
        distance = haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        best = F.min(F.when(F.col("_lat").isNotNull(), F.struct(distance.alias("distance_km"), F.col(name))))
        # Stored once: what is found and what is left both read it.
        near = near.groupBy(*points.columns).agg(best.alias("_best")).checkpoint()
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(edge / 2, 1))
        sure = F.coalesce(F.col("_best.distance_km") <= reach, F.lit(False)) if edge < 2 else F.col("_best").isNotNull()
        hits = near.where(sure).select(*points.columns, f"_best.{name}", "_best.distance_km")
        found = hits if found is None else found.unionByName(hits)
        left = near.where(~sure).select(*points.columns)
        if left.isEmpty():
            break
    return found
