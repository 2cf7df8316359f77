"""Map tiles: counting masts per tile and zoom level, and storing the counts for map windows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.sources import store

# Rows of one file, about; a map window reads a few files.
FILE_ROWS = 1 << 16


def tile_x(longitude: Column, zoom: int) -> Column:
    """Tile column from the west, in the usual web map projection."""
    return _inside(F.floor((longitude.cast("double") + 180) / 360 * (1 << zoom)), zoom)


def tile_y(latitude: Column, zoom: int) -> Column:
    """Tile row from the north. Positions beyond the map's edge, the poles included, are in the outermost rows."""
    p = F.radians(latitude.cast("double"))
    row = F.floor((1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2 * (1 << zoom))
    return F.when(latitude >= 89.9, 0).when(latitude <= -89.9, (1 << zoom) - 1).otherwise(_inside(row, zoom))


def _inside(tile: Column, zoom: int) -> Column:
    return F.greatest(F.lit(0), F.least(tile, F.lit((1 << zoom) - 1))).cast("int")


def curve_place(x: Column, y: Column, bits: int) -> Column:
    """Place of a tile on a curve that keeps neighbours together: the bits of both numbers in turn."""
    place = F.lit(0).cast("bigint")
    for bit in range(bits):
        for shift, tile in enumerate((x, y)):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(tile, bit).bitwiseAND(1).cast("bigint"), 2 * bit + shift))
    return place


def count_tiles(cells: DataFrame, first_zoom: int, last_zoom: int) -> DataFrame:
    """Masts per zoom, tile and operator from rows (longitude, latitude, exploitant, live, pending).

    Masts are counted once, at the last zoom level; a tile of any other is the sum of those inside it."""
    live = F.col("live") > 0
    finest = (cells.groupBy(tile_x(F.col("longitude"), last_zoom).alias("x"), tile_y(F.col("latitude"), last_zoom).alias("y"), "exploitant")
              .agg(F.count_if(live).alias("live"), F.count_if(~live & (F.col("pending") > 0)).alias("pending")))
    up = F.lit(last_zoom) - F.col("zoom")
    return (finest.select("*", F.explode(F.sequence(F.lit(first_zoom), F.lit(last_zoom))).alias("zoom"))
            .groupBy("zoom", F.call_function("shiftright", "x", up).alias("tile_x"), F.call_function("shiftright", "y", up).alias("tile_y"), "exploitant")
            .agg(F.sum("live").alias("n_live"), F.sum("pending").alias("n_pending")))


def write_along_curve(rows: DataFrame, path: str, order: list[Column], file_rows: int = FILE_ROWS) -> DataFrame:
    """Write rows sorted by a place on the map, in files of about ``file_rows``. The smallest and largest
    values kept with each file then let readers skip nearly all of what a map window lacks."""
    placed = store.persist(rows.select("*", *[c.alias(f"_order{i}") for i, c in enumerate(order)]), path + "_unsorted")
    names = [f"_order{i}" for i in range(len(order))]
    files = max(1, -(-placed.count() // file_rows))
    return store.persist(placed.repartitionByRange(files, *names).sortWithinPartitions(*names).drop(*names), path)


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write a layer of tiles by zoom level and, inside it, along the curve."""
    return write_along_curve(tiles, path, [F.col("zoom"), curve_place(F.col("tile_x"), F.col("tile_y"), 30)])


def write_map_matrix(cells: DataFrame, path: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write rows that have a longitude and latitude along the curve; those without a place come together."""
    x, y = tile_x(F.col("longitude"), 20), tile_y(F.col("latitude"), 20)
    return write_along_curve(cells, path, [curve_place(x, y, 20)], file_rows)


def read_window(tiles: DataFrame, zoom: int, west: float, south: float, east: float, north: float) -> DataFrame:
    """Tiles of a layer that a map window touches."""
    x0, x1, y0, y1 = tiles.sparkSession.range(1).select(
        tile_x(F.lit(west), zoom), tile_x(F.lit(east), zoom), tile_y(F.lit(north), zoom), tile_y(F.lit(south), zoom)).first()
    return tiles.where((F.col("zoom") == zoom) & F.col("tile_x").between(x0, x1) & F.col("tile_y").between(y0, y1))
