"""Nearest neighbours on a sphere, found without comparing all pairs.

Points are unit vectors, so neither the poles nor the date line are special. Space is cut into cubes, each
of which holds 4 x 4 x 4 cubes of the next level. A search starts in the smallest cube around it that
holds a target: the target's box there bounds the distance. Only the few cubes within that distance are
opened, level by level, and those that begin farther away than another one ends are dropped. What is left
in the end are single targets. So an island far away from all targets costs hardly more than a city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.session import work_root
from mastline.sources.store import persist

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
DEEPEST = 10  # levels whose cube numbers fit into 20 bits for each axis
# Room for rounding in bounds of squared distances, which lie between 0 and 4.
ROOM = 1e-14
SAME_KM = 9  # decimals: distances that differ by less than a micrometre are equal


def distance_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance between points in degrees."""
    a, b, c, d = (F.radians(F.col(x).cast("double")) for x in (lat1, lat2, lon1, lon2))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((d - c) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _with_vector(df: DataFrame) -> DataFrame:
    lon, lat = F.radians(F.col("lon").cast("double")), F.radians(F.col("lat").cast("double"))
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(axis: Column, level: Column) -> Column:
    """Number of the slice of a level that a coordinate lies in."""
    slices = F.pow(F.lit(4.0), level)
    return F.greatest(F.lit(0), F.least(F.floor((axis + 1) / 2 * slices), slices - 1)).cast("bigint")


def _key(cells: list[Column]) -> Column:
    return F.shiftleft(cells[0], 40).bitwiseOR(F.shiftleft(cells[1], 20)).bitwiseOR(cells[2])


def _cube_key(level: Column) -> Column:
    return _key([_cell(F.col(a), level) for a in AXES])


def _tree(points: DataFrame, depth: int) -> DataFrame:
    """Boxes around the targets of every cube, and last the targets themselves, with the cube around each."""
    level = F.col("level")
    boxes = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).groupBy(
        "kind", "level", _cube_key(level).alias("cell"), F.when(level > 0, _cube_key(level - 1)).alias("parent")).agg(
        *[f(a).alias(f"{a}{i}") for a in AXES for i, f in enumerate((F.min, F.max))])
    leaves = points.select("kind", F.lit(depth + 1).alias("level"), F.lit(None).cast("bigint").alias("cell"),
                           _cube_key(F.lit(depth)).alias("parent"), *[F.col(a).alias(f"{a}{i}") for a in AXES for i in (0, 1)],
                           "id", "lon", "lat")
    return boxes.unionByName(leaves, allowMissingColumns=True)


def _bounds() -> tuple[Column, Column]:
    """Squared distances between which all targets of a box lie."""
    low = [F.greatest(F.col(f"{a}0") - F.col(a), F.col(a) - F.col(f"{a}1"), F.lit(0.0)) for a in AXES]
    high = [F.greatest(F.abs(F.col(a) - F.col(f"{a}0")), F.abs(F.col(a) - F.col(f"{a}1"))) for a in AXES]
    return tuple(x * x + y * y + z * z for x, y, z in (low, high))


def nearest_on_sphere(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """For every query, the nearest target of its kind: id, kind, nearest and distance_km.

    Both tables have kind, id, lon and lat in degrees, none of them null; queries are distinct in (kind, id).
    Of equally near targets the one with the lowest id counts. Queries of a kind without targets
    have nulls. Targets at one position are compared as one."""
    work = work_root(queries.sparkSession, "nearest")
    points = persist(_with_vector(targets.groupBy("kind", "lon", "lat").agg(F.min("id").alias("id"))), f"{work}/points")
    depth = min(DEEPEST, math.ceil(math.log(max(points.count(), 1), 16)) + 3)
    tree = persist(_tree(points, depth), f"{work}/tree")
    low, high = _bounds()
    asked = _with_vector(queries.select("kind", "id", "lon", "lat"))
    here = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")).withColumn("cell", _cube_key(F.col("level")))
    around = (here.join(tree.drop("id", "lon", "lat"), ["kind", "level", "cell"])
              .groupBy("kind", "id").agg(F.max("level").alias("level"), F.min(high).alias("within"), *[F.first(c).alias(c) for c in ("lon", "lat", *AXES)]))
    # The smallest cube's box bounds the distance by less than a cube of the level above, so that at
    # most two slices of each axis are in reach there.
    level, reach = F.greatest(F.col("level") - 1, F.lit(0)), F.sqrt("within") + 1e-7
    start = around.withColumn("level", level)
    for a in AXES:
        start = start.withColumn(f"_{a}", F.explode(F.sequence(_cell(F.col(a) - reach, F.col("level")), _cell(F.col(a) + reach, F.col("level")))))
    start = persist(start.select("kind", "id", "lon", "lat", *AXES, "within", "level", _key([F.col(f"_{a}") for a in AXES]).alias("parent")), f"{work}/start")

    columns = ["kind", "id", "lon", "lat", *AXES, "within", "parent"]
    each = Window.partitionBy("kind", "id")
    found = None
    for step in range(depth + 1):
        opened = start.where(F.col("level") == step).select(*columns)
        opened = opened if found is None else opened.unionByName(found)
        boxes = tree.where(F.col("level") == step + 1).drop("level").withColumnsRenamed({"id": "target", "lon": "target_lon", "lat": "target_lat"})
        found = (opened.join(boxes, ["kind", "parent"]).withColumn("low", low)
                 .withColumn("within", F.least("within", F.min(high).over(each))).where(F.col("low") <= F.col("within") + ROOM))
        found = found.select(*columns[:-1], F.col("cell").alias("parent"), *(["target", "target_lon", "target_lat"] if step == depth else []))
    away = distance_km("lon", "lat", "target_lon", "target_lat")
    best = found.withColumn("km", away).groupBy("kind", "id").agg(F.min(F.struct(F.round("km", SAME_KM).alias("about"), "target", "km")).alias("best"))
    return queries.select("kind", "id").join(best, ["kind", "id"], "left").select(
        "kind", "id", F.col("best.target").alias("nearest"), F.col("best.km").alias("distance_km"))
