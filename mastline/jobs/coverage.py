"""Jobs that compare where operators are live: sharing candidates, changes and map tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions.text import is_pending, sql_is_pending, sql_name_key
from mastline.jobs.sqlparts import MASTS, ROWS
from mastline.operators import ingest
from mastline.operators import matrix as mx
from mastline.operators.common import operator_array, operator_index, staged_masts, tracked_operators
from mastline.operators.nearest import EARTH_KM, nearest_on_sphere
from mastline.operators.tiles import count_tiles, write_tiles
from mastline.session import work_root
from mastline.sources import store
from mastline.sources.tables import read_tables


def placed(masts: DataFrame) -> DataFrame:
    """Masts whose position is known: neither coordinate is NULL, and not both are 0."""
    return masts.where("longitude is not null and latitude is not null and not (longitude = 0 and latitude = 0)")


def nearest_live_mast(spark: SparkSession, folder: str) -> DataFrame:
    """For every mast and tracked operator that isn't live on it, the nearest mast where it is."""
    t = read_tables(spark, folder, "supports", "antennes", "exploitants")
    operators = tracked_operators(t["exploitants"])
    masts = placed(staged_masts(t["supports"], ["longitude", "latitude"])).select(
        F.col("support_id").alias("id"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    live = (t["antennes"].where(~is_pending("exploitant")).select(F.col("support_id").alias("id"), operator_index("exploitant", operators).alias("kind"))
            .where("kind is not null").distinct())
    masts = store.persist(masts.join(live.groupBy("id").agg(F.collect_set("kind").alias("live")), "id", "left"),
                          store.join(work_root(spark, "nearest_live_mast"), "masts"))
    every = masts.select("*", F.posexplode(operator_array(operators)).alias("kind", "exploitant")).withColumn(
        "is_live", F.coalesce(F.array_contains("live", F.col("kind")), F.lit(False)))
    columns = ["kind", "id", "lon", "lat"]
    found = nearest_on_sphere(every.where(~F.col("is_live")).select(*columns), every.where("is_live").select(*columns))
    return found.select(F.col("id").alias("support_id"), F.get(operator_array(operators), F.col("kind")).alias("exploitant"),
                        F.col("nearest").alias("nearest_support_id"), "distance_km")


# The same by comparing all pairs of masts.
NEAREST_LIVE_MAST_SQL = f"""WITH {MASTS},
m AS (SELECT support_id, longitude, latitude, radians(CAST(longitude AS DOUBLE)) AS x, radians(CAST(latitude AS DOUBLE)) AS y FROM masts
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)),
l AS (SELECT DISTINCT a.support_id, e.exploitant FROM antennes a JOIN exploitants e
      ON {sql_name_key('a.exploitant')} = {sql_name_key('e.exploitant')} WHERE NOT {sql_is_pending('a.exploitant')}),
q AS (SELECT m.*, e.exploitant FROM m CROSS JOIN exploitants e
      WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.support_id = m.support_id AND l.exploitant = e.exploitant)),
p AS (SELECT q.support_id, q.exploitant, t.support_id AS other, {2 * EARTH_KM} * asin(sqrt(least(1,
        power(sin((t.y - q.y) / 2), 2) + cos(q.y) * cos(t.y) * power(sin((t.x - q.x) / 2), 2)))) AS km
      FROM q LEFT JOIN (SELECT m.*, l.exploitant FROM m JOIN l USING (support_id)) t ON t.exploitant = q.exploitant)
SELECT support_id, exploitant, other AS nearest_support_id, km AS distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY support_id, exploitant ORDER BY round(km, 9), other) AS r FROM p) WHERE r = 1"""


def status(cell: Column) -> Column:
    """live with any live row, else pending with any pending row, else none."""
    return F.when(cell["live"] > 0, "live").when(cell["pending"] > 0, "pending").otherwise("none")


def operator_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Masts where the newest deliveries change a tracked operator's status against staging.

    Of the files that hold a mast, the one fetched last counts, with its antenna records alone; a mast
    that has lost all its antennas there is one whose operators disappeared."""
    t = read_tables(spark, folder, "supports", "antennes", "downloads", "frequences", "exploitants")
    operators, parsed = tracked_operators(t["exploitants"]), ingest.parsed(t["downloads"])
    fetched = parsed["files"].select("download_id", F.struct("fetched_at", "download_id").alias("fetch"))
    newest = (parsed["supports"].where("accepted and support_id is not null").join(fetched, "download_id")
              .groupBy("support_id").agg(F.max("fetch").alias("fetch")).select("support_id", F.col("fetch.download_id").alias("download_id")))
    delivered = parsed["antennes"].where("accepted").join(newest, ["support_id", "download_id"], "left_semi")
    old, new = (mx.antenna_counts_by_mast(rows, t["frequences"], operators).select("support_id", F.col("cells").alias(name))
                for rows, name in ((t["antennes"], "old"), (delivered, "new")))
    both = (t["supports"].select("support_id").distinct().join(newest.select("support_id"), "support_id")
            .join(old, "support_id", "left").join(new, "support_id", "left"))
    before, after = (status(F.try_element_at(c, F.col("op"))) for c in ("old", "new"))
    return (both.select("*", F.posexplode(operator_array(operators)).alias("op", "exploitant"))
            .select("support_id", "exploitant", before.alias("old_status"), after.alias("new_status")).where("old_status <> new_status"))


# Zoom levels of the map layer.
ZOOMS = (5, 14)


def map_tiles(spark: SparkSession, folder: str, zooms: tuple[int, int] = ZOOMS, root: str | None = None) -> DataFrame:
    """Masts of each tracked operator in every map tile of all zoom levels: live ones, and those with
    pending antennas only. The layer is written under ``root`` so that a map window reads little of it."""
    t = read_tables(spark, folder, "supports", "antennes", "frequences", "exploitants")
    operators = tracked_operators(t["exploitants"])
    masts = placed(staged_masts(t["supports"], ["longitude", "latitude"]))
    cells = mx.sparse_matrix(masts, mx.antenna_counts_by_mast(t["antennes"], t["frequences"], operators), operators,
                             ["support_id", "longitude", "latitude"])
    return write_tiles(count_tiles(cells, *zooms), store.join(root or work_root(spark, "map_tiles"), "tiles"))


_TILE_ROW = "(1 - ln(tan(radians(CAST(latitude AS DOUBLE))) + 1 / cos(radians(CAST(latitude AS DOUBLE)))) / pi()) / 2"
MAP_TILES_SQL = f"""WITH {MASTS}, {ROWS},
c AS (SELECT support_id, op, count(*) FILTER (WHERE NOT pending) AS a, count(*) FILTER (WHERE pending) AS p
      FROM rows WHERE op IS NOT NULL GROUP BY 1, 2),
z AS (SELECT CAST(range AS INT) AS zoom, CAST(power(2, range) AS BIGINT) AS n FROM range({ZOOMS[0]}, {ZOOMS[1]} + 1))
SELECT zoom, CAST(greatest(0, least(n - 1, floor(n * (CAST(longitude AS DOUBLE) + 180) / 360))) AS INT) AS tile_x,
       CAST(greatest(0, least(n - 1, floor(n * {_TILE_ROW}))) AS INT) AS tile_y, op AS exploitant,
       count(*) FILTER (WHERE a > 0) AS n_live, count(*) FILTER (WHERE a = 0) AS n_pending
FROM masts JOIN c USING (support_id) CROSS JOIN z
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0) GROUP BY ALL"""
