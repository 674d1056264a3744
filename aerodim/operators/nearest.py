"""Exact nearest neighbours on the globe, searched in cells that grow until they hold enough."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodim.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from aerodim.operators.lookup import look_up

AXES = ("x", "y", "z")


def _cells(df: DataFrame, size: float, around: bool) -> DataFrame:
    """``df`` with its cell in a grid of cubes; with ``around`` once for each cell that touches it."""
    steps = F.array(*[F.lit(i) for i in ((-1, 0, 1) if around else (0,))])
    for axis in AXES:
        df = df.withColumn(f"{axis}_step", F.explode(steps)).withColumn(
            f"{axis}_cell", F.floor((F.col(axis) + 1) / size) + F.col(f"{axis}_step")).drop(f"{axis}_step")
    return df


def nearest_neighbours(places: DataFrame, k: int) -> DataFrame:
    """``(id, rank, neighbour_id, km)``: for each of ``places (id, latitude, longitude)`` its ``k`` nearest others.

    Ordered by distance, rounded to the metre, then id.  All places take part; all
    others are listed if there are fewer than ``k``.  A place looks at its own cell and
    those around it.  If these don't settle its neighbours, it looks again in cells
    twice as wide.  Of places at one position only the ``k + 1`` smallest ids can be
    anyone's neighbours, and they are searched for together, so a common position costs
    no more than a rare one.
    """
    here = ["latitude", "longitude"]
    first = F.row_number().over(Window.partitionBy(*here).orderBy("id"))
    spots = (places.select("id", *here).withColumn("n", first).where(F.col("n") <= k + 1).groupBy(*here)
             .agg(F.collect_list("id").alias("ids"))
             .select(*here, "ids", *[c.alias(a) for a, c in zip(AXES, unit_vector(F.col("latitude"), F.col("longitude")))])
             .checkpoint())
    size = min(2.0, math.sqrt(4 * math.pi * (k + 1) / max(1, spots.count())) / 2)
    seekers, settled = spots.drop("ids"), []
    targets = spots.select("ids", *[F.col(c).alias(f"to_{c}") for c in here], *AXES)
    while True:
        km = distance_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
        near = (_cells(seekers, size, True).drop(*AXES).join(_cells(targets, size, False).drop(*AXES), [f"{a}_cell" for a in AXES])
                .select(*here, F.round(km, 3).alias("km"), F.explode("ids").alias("neighbour_id")))
        order = Window.partitionBy(*here).orderBy("km", "neighbour_id")
        best = (near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).groupBy(*here)
                .agg(F.sort_array(F.collect_list(F.struct("km", "neighbour_id"))).alias("near")).checkpoint())
        if size >= 2:  # the cells looked at hold the whole globe
            settled.append(best)
            break
        sure = 2 * EARTH_RADIUS_KM * math.asin(size / 2) - 0.001  # nothing nearer than this lies outside
        done = (F.size("near") == k + 1) & (F.element_at("near", -1)["km"] < sure)
        settled.append(best.where(done))
        seekers = seekers.join(best.where(~done).select(*here), here, "left_semi").checkpoint()
        if seekers.isEmpty():
            break
        size = min(2.0, 2 * size)
    found = look_up(places.select("id", *here), reduce(DataFrame.unionByName, settled), here)
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("id")), 1, k)
    return found.select("id", F.posexplode(others).alias("rank", "x")).select(
        "id", (F.col("rank") + 1).alias("rank"), "x.neighbour_id", "x.km")
