"""Nearest live masts, status changes and map tiles. Deliveries here are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from mastline.jobs import coverage as jobs
from mastline.operators.nearest import nearest_on_sphere
from mastline.operators.tiles import count_tiles, read_window, write_tiles
from tests.archives import delivery, downloads_frame
from tests.compare import assert_same
from tests.test_written_tables import antenna, frame, mast

POINTS = "kind string, id long, lon double, lat double"


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_equals_brute_force_at_poles_date_line_and_ties(spark):
    rng = random.Random(3)
    places = [(round(rng.uniform(-180, 180), 3), round(rng.uniform(-90, 90), 3)) for _ in range(60)]
    places += [(round(rng.gauss(2, 0.05), 3), round(rng.gauss(48, 0.05), 3)) for _ in range(60)]
    places += [(180, 0), (-180, 0), (0, 90), (77, 90), (0, -90), (179.99, 10), (-179.99, 10), (10, 0), (12, 0), (14, 0), (2, 48), (2, 48)]
    queries = [(kind, i, float(x), float(y)) for kind in "abc" for i, (x, y) in enumerate(places)]
    targets = [("a", 1000 + i, float(x), float(y)) for i, (x, y) in enumerate(places) if i % 3 == 0]
    targets += [("a", 999, 2.0, 48.0), ("b", 5, -61.0, 14.6), ("b", 4, -61.0, 14.6)]  # one far island; nothing for kind c
    found = nearest_on_sphere(spark.createDataFrame(queries, POINTS), spark.createDataFrame(targets, POINTS)).collect()
    assert len(found) == len(queries)
    got = {(r.kind, r.id): r for r in found}
    for kind, i, x, y in queries:
        best = min(((round(km((x, y), t[2:]), 9), t[1]) for t in targets if t[0] == kind), default=(None, None))
        row = got[kind, i]
        assert row.nearest == best[1]
        assert row.distance_km is None if best[0] is None else abs(row.distance_km - best[0]) < 1e-6


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nearest_live_mast(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.nearest_live_mast(spark, folder), folder, jobs.NEAREST_LIVE_MAST_SQL)


def test_status_changes(spark, scratch):
    early, late = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2)
    pending, band = "Antenne autorisée mais non activée", "799,6;810,4"
    files = [(1, "A.zip", delivery([mast(n, "78000") for n in (1, 2, 3, 4)], [antenna(n, "X") for n in (1, 2, 3, 4)]), late),
             (2, "B.zip", delivery([mast(1, "78000"), mast(9, "78000")], [antenna(1, "x  "), antenna(2, "Y")]), early),
             (3, None, delivery([mast(2, "78000"), mast(3, "78000")], [antenna(2, pending, band), antenna(4, "Y")]), late)]
    downloads = downloads_frame(spark, [f[:3] for f in files])
    times = F.element_at(F.create_map(*[F.lit(v) for f in files for v in (f[0], f[3])]), F.col("download_id").cast("int"))
    tables = {
        "downloads": downloads.withColumn("fetched_at", times.cast("timestamp_ntz")),
        "supports": frame(spark, "supports", [dict(support_id=n, archive="o", row_no=n) for n in (1, 2, 3, 4, 5)] * 2),
        "antennes": frame(spark, "antennes", [dict(antenne_id=i, support_id=n, exploitant=op, ajout=early, activee=1, archive="o", row_no=i)
                                              for i, (n, op) in enumerate([(1, "X"), (2, "X"), (3, "X"), (4, "Ý"), (5, "X"), (7, "X")])]),
        "frequences": frame(spark, "frequences", [dict(exploitant="y", debut=800, fin=810)]),
        "exploitants": frame(spark, "exploitants", [dict(exploitant="X"), dict(exploitant="Y")])}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}")
    got = {(r.support_id, r.exploitant): (r.old_status, r.new_status) for r in jobs.operator_status_changes(spark, scratch).collect()}
    # Masts 2 and 3 were delivered twice at one time, so the higher number counts; 3 lost all antennas there.
    assert got == {(2, "X"): ("live", "none"), (2, "Y"): ("none", "pending"), (3, "X"): ("live", "none"),
                   (4, "X"): ("none", "live"), (4, "Y"): ("live", "none")}


def test_map_edges_and_windows(spark, scratch):
    rows = [(0.0, 90.0), (0.0, -90.0), (180.0, 86.0), (-180.0, -86.0), *((x / 50, y / 50) for x in range(0, 250, 2) for y in range(2200, 2400, 2))]
    cells = spark.createDataFrame([(x, y, "X", 1, 0) for x, y in rows], "longitude double, latitude double, exploitant string, live long, pending long")
    layer = write_tiles(count_tiles(cells, 0, 14), f"{scratch}/tiles")
    edges = {(r.tile_x, r.tile_y) for r in layer.where("zoom = 1").collect()}
    assert edges == {(1, 0), (1, 1), (0, 1)}
    window = read_window(layer, 14, 1.0, 45.0, 1.2, 45.2)
    inside = sum(1.0 <= x <= 1.2 and 45.0 <= y <= 45.2 for x, y in rows)
    assert inside <= window.agg(F.sum("n_live")).first()[0] < 2 * inside + 20
