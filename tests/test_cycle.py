import datetime as dt

from pyspark.sql import functions as F

from mastline.plans.cycle import run_cycle
from mastline.sources.tables import read_tables

INPUTS = ("departements", "notices", "downloads", "replies", "supports", "antennes", "frequences", "exploitants")


def test_cycle_blocks_publication_while_departments_are_pending(spark, sf001, scratch):
    tables = read_tables(spark, sf001, *INPUTS)
    report = {(r.step, r.measure): r.n for r in run_cycle(spark, tables, scratch, dt.datetime(2026, 7, 6)).collect()}
    assert report[("reset", "departments")] == 101
    assert report[("check", "pending")] + report[("request", "requested")] == 101
    assert report[("publish", "committed")] == 0


def test_cycle_runs_post_import_when_every_department_is_done(spark, sf001, scratch):
    from mastline.operators import ingest
    tables = read_tables(spark, sf001, *INPUTS)
    labels = ingest.delivery_labels(ingest.parsed(tables["downloads"])["supports"]).select("departement")
    # A ledger made up for the test: only the departments that have a delivery, each
    # with a successful export reply, so none is pending or missing after ingest.
    ledger = tables["departements"].join(labels, F.col("dp_numero") == F.col("departement"), "left_semi")
    replies = ledger.select(F.col("dp_id").alias("reply_id"), "dp_id",
                            F.lit(dt.datetime(2026, 7, 1)).cast("timestamp_ntz").alias("ts"),
                            F.lit('{"success":true}').alias("body"))
    tables = {**tables, "departements": ledger, "replies": replies}
    rows = run_cycle(spark, tables, scratch, dt.datetime(2026, 7, 6)).collect()
    report = {(r.step, r.measure): r.n for r in rows}
    assert ledger.count() > 0
    assert report[("check", "pending")] == 0 and report[("check", "missing")] == 0
    n_ops = tables["exploitants"].count()
    assert report[("post_import", "matrix_rows")] == report[("ingest", "supports")] * n_ops
