import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mastline.jobs import streams as jobs
from mastline.sources.tables import read_tables
from mastline.streaming import ingest as stream_ingest
from tests.compare import assert_same

CASES = [
    (jobs.stream_notice_links, jobs.STREAM_NOTICE_LINKS_SQL),
    (jobs.stream_export_log, jobs.STREAM_EXPORT_LOG_SQL),
    (jobs.stream_department_counts, jobs.STREAM_DEPARTMENT_COUNTS_SQL),
    (jobs.stream_load_rate, jobs.STREAM_LOAD_RATE_SQL),
    (jobs.stream_matrix_counts, jobs.STREAM_MATRIX_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_reference_sql(spark, sf001, scratch, job, sql):
    assert_same(job(spark, sf001, root=scratch), sf001, sql)


def test_archive_ingest_restart_and_replay(spark, sf001, scratch):
    ledger = read_tables(spark, sf001, "departements")["departements"]
    first = {r.download_id: r for r in stream_ingest.stream_archive_ingest(spark, sf001, ledger, scratch).collect()}
    downloads = read_tables(spark, sf001, "downloads")["downloads"]
    assert set(first) == {r.download_id for r in downloads.select("download_id").collect()}
    staged = spark.read.parquet(os.path.join(scratch, "antennes")).count()
    again = stream_ingest.stream_archive_ingest(spark, sf001, ledger, scratch).collect()
    assert len(again) == len(first)
    # Replaying batch 0 rewrites its own folders and adds no rows.
    stream_ingest.process_batch(downloads, 0, ledger, scratch, dt.datetime(2026, 7, 1))
    assert spark.read.parquet(os.path.join(scratch, "antennes")).count() == staged
    ids = spark.read.parquet(os.path.join(scratch, "antennes")).select("antenne_id")
    assert ids.distinct().count() == staged
    ok = [r for r in first.values() if r.status == "ok"]
    assert sum(r.n_antennes for r in ok) == staged
    assert all(r.n_supports == 0 for r in first.values() if r.status != "ok")
    assert {r.status for r in first.values()} <= {"ok", "empty", "expired", "too_small", "corrupt"}
    stamped = stream_ingest.staged_ledger(spark, ledger, scratch)
    assert stamped.where(F.col("dp_id").isin([r.dp_id for r in ok if r.dp_id])).where(
        F.col("dp_date_import").isNull()).count() == 0


def test_streams_read_tables_kept_as_folders(spark, sf001, scratch):
    replies = read_tables(spark, sf001, "replies")["replies"]
    for name in ("replies", "replies.parquet"):
        folder = os.path.join(scratch, name + "_input")
        replies.repartition(3).write.parquet(os.path.join(folder, name))
        assert jobs.stream_export_log(spark, folder, os.path.join(scratch, name + "_out")).count() == jobs.stream_export_log(spark, sf001).count()
