"""Deliveries that arrive as zip files, and the ledger they stamp. All files are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mastline.jobs import streams
from mastline.sources.archives import archive_batches, read_export_archives
from mastline.streaming import ingest
from tests.archives import delivery, downloads_frame
from tests.test_written_tables import antenna, frame, mast


def land(folder, day, number, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"202607{day:02d}T120000000000_{number}.zip"), "wb") as file:
        file.write(content)


def state(df):
    return {r.support_id: (r.download_id, r.departement, r.n_antennes) for r in df.collect()}


def test_archives_are_read_in_bounded_batches():
    rows = [antenna(n) for n in range(30_000)]
    batches = list(archive_batches(1, delivery([mast(1, "78000")], rows)))
    assert max(b.num_rows for b in batches) <= 8192
    assert [r for b in batches[1:] for r in b.column("row_no").to_pylist()] == list(range(2, 30_002))
    content = bytearray(delivery([mast(1, "78000")], rows))
    at = content.index(b"Sites_Antennes_Bandes.csv") + 5000
    content[at:at + 50] = bytes(50)  # damaged in the middle of the second member
    assert [b.column("ok").to_pylist() for b in archive_batches(1, bytes(content))] == [[False]]


def test_the_stored_ledger_is_stamped_once_for_each_batch(spark, scratch):
    files = [(1, "d/A.zip", delivery([mast(1, "20100"), mast(2, "20150"), mast(3, "78000")], [])), (2, None, delivery([mast(1, "78000")], [])),
             (3, "C.zip", delivery([mast(1, "78000")], [])), (4, "D.zip", b"")]
    day = {1: 5, 2: 9, 3: 7, 4: 1}
    downloads = downloads_frame(spark, files).withColumn("fetched_at", F.expr("make_timestamp_ntz(2026, 6, 1, 0, 0, 0)") + F.make_interval(days=F.element_at(
        F.create_map(*[F.lit(v) for pair in day.items() for v in pair]), F.col("download_id").cast("int"))))
    late = dt.datetime(2027, 1, 1)
    ledger = frame(spark, "departements", [dict(dp_id=1, dp_numero="78", dp_date_import=late, dp_nom_fichier_zip="old"), dict(dp_id=2, dp_numero="2A"),
                                           dict(dp_id=3, dp_numero="20", dp_nom_fichier_zip="kept")])

    def stored():
        return {r.dp_numero: (r.dp_date_import, r.dp_nom_fichier_zip) for r in ingest.staged_ledger(spark, ledger, scratch).collect()}

    times = [dt.datetime(2026, 7, n) for n in (1, 2, 3, 4)]
    for batch, number in enumerate((2, 1, 3, 4)):  # file 2, fetched last, comes first
        ingest.process_batch(downloads.where(F.col("download_id") == number), batch, ledger, scratch, times[batch])
    want = {"78": (times[2], None), "2A": (times[1], "A.zip"), "20": (None, "kept")}
    assert stored() == want
    ingest.process_batch(downloads.where("download_id = 4"), 3, ledger, scratch, times[3])
    assert stored() == want


def test_archives_of_one_table_file_are_spread_over_tasks(spark, scratch):
    files = [(n, f"{n}.zip", delivery([mast(n, "78000")], [antenna(n)] * 50)) for n in range(1, 9)]
    downloads_frame(spark, files).coalesce(1).write.parquet(f"{scratch}/downloads")
    ledger = frame(spark, "departements", [dict(dp_id=1, dp_numero="78")])
    ingest.process_batch(spark.read.parquet(f"{scratch}/downloads"), 0, ledger, scratch, dt.datetime(2026, 7, 1))
    records = spark.read.parquet(f"{scratch}/_records/batch_id=0")
    assert len(records.inputFiles()) > 1 and records.select("download_id").distinct().count() == 8


def test_ledger_after_all_given_files(spark, sf001, scratch):
    found = streams.stream_archive_ingest_ledger(spark, sf001, scratch)
    before = {r.dp_id: r for r in spark.read.parquet(f"{sf001}/departements.parquet").collect()}
    rows = found.collect()
    assert len(rows) == len(before)
    stamped = [r for r in rows if r.dp_date_import == streams.IMPORTED_AT]
    assert stamped and all(r.dp_date_import == before[r.dp_id].dp_date_import for r in rows if r not in stamped)
    assert sorted(streams.stream_archive_ingest_ledger(spark, sf001, scratch).collect()) == sorted(rows)
