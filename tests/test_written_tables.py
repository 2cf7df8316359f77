"""What the jobs that change state leave in the tables they write. All deliveries, notices and
replies here are made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from mastline.functions.mail import EXPORT_SUBJECT, LINK_PREFIX, attachment_filename
from mastline.functions.replies import outcome
from mastline.jobs import ledger, mail
from mastline.operators.gates import scaled_bounds
from mastline.plans.cycle import run_cycle
from mastline.session import checkpoint_dir
from mastline.sources.archives import archive_records
from mastline.sources.tables import SCHEMAS, column_names, read_tables
from tests.archives import delivery, downloads_frame

NOW = dt.datetime(2026, 7, 6)


def frame(spark, name, rows):
    columns = column_names(name)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def mast(n, postal):
    return f"{n};2;48;x;1;;;{postal};V;M;1;"


def antenna(n, operator="X", band="1;2"):
    return f"{n};1;{operator};P;1;1;D;1;1;GSM;{band};MHz"


def written(spark, job, table):
    """The newest table that a job wrote."""
    found = glob.glob(os.path.join(checkpoint_dir(spark), "mastline", job, "*", table))
    return spark.read.parquet(max(found, key=os.path.getmtime))


@pytest.fixture()
def downloads(spark):
    return downloads_frame(spark, [
        (1, "EXPORT_A.zip", delivery([mast(1, "78000")], [antenna(1)] * 3)),
        (2, "EXPORT_B.zip", delivery([mast(1, "78000")], [antenna(1)] * 2)),  # brings no new mast
        (3, None, delivery([mast(9, "78000")], [antenna(9)] * 5))])


def test_a_drained_mailbox_is_empty(spark, sf01):
    rows = mail.drain_mailbox(spark, sf01).collect()
    assert {r.action for r in rows} == {"processed", "discarded"}
    assert written(spark, "drain_mailbox", "notices").count() == 0
    processed = sum(r.status is not None for r in rows)
    before = read_tables(spark, sf01, "import_trace")["import_trace"].count()
    assert written(spark, "drain_mailbox", "import_trace").count() == before + 2 * processed


def test_a_national_cycle_publishes(spark, scratch):
    codes = {"78": "78000", "2A": "20100", "2B": "20200", "974": "97400"}
    tokens = {code: f"{i:032d}" for i, code in enumerate(codes)}
    files = [(i, f"EXPORT_{code}.zip", delivery([mast(i, postal)], [antenna(i)] * 40)) for i, (code, postal) in enumerate(codes.items(), 1)]
    downloads = downloads_frame(spark, files)
    urls = F.element_at(F.create_map(*[F.lit(x) for i, code in enumerate(codes, 1) for x in (i, LINK_PREFIX + tokens[code])]), F.col("download_id").cast("int"))
    tables = {
        "downloads": downloads.withColumn("url", urls),
        "departements": frame(spark, "departements", [
            dict(dp_id=i, dp_numero=code, dp_nom=code, importer=1, dp_nbr_supports=0, dp_nbr_antennes=0, pays_id=1)
            for i, code in enumerate(codes, 1)]),
        "replies": frame(spark, "replies", [dict(reply_id=i, dp_id=i, ts=NOW, body='{"success": true}') for i in range(1, 5)]),
        "notices": frame(spark, "notices", [dict(msg_index=i, sender="s", subject=EXPORT_SUBJECT, received_at=NOW,
                                                 body=LINK_PREFIX + t + " ") for i, t in enumerate(tokens.values())]),
        "supports": frame(spark, "supports", []), "antennes": frame(spark, "antennes", []),
        "frequences": frame(spark, "frequences", []), "exploitants": frame(spark, "exploitants", [dict(exploitant="X")])}
    report = {r.measure: r.n for r in run_cycle(spark, tables, scratch, NOW, f=0.00004).collect()}
    assert (report["pending"], report["missing"], report["supports"], report["antennes"], report["committed"]) == (0, 0, 4, 160, 1)


def test_only_plain_json_objects_count_as_replies(spark):
    bodies = {'{"success":true}': "success", ' {"a":[1],"success":false} ': "refused", '{"success":true} <html>': "malformed",
              "{'success':true}": "malformed", '{"success":true,"success":"no"}': "malformed", '{"success":"no","success":true}': "success",
              '[{"success":true}]': "malformed", '{"success":true},{"success":true}': "malformed", '{"success":tr': "malformed",
              '{"success":"true"}': "malformed", '{"success":null}': "malformed", "{}": "malformed", "": "malformed", "null": "malformed", None: "malformed"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", outcome("body").alias("o")).collect()
    assert {r.body: r.o for r in rows} == bodies


def test_long_headers_and_unparsable_members(spark):
    name = "x" * (1 << 21) + ".zip"
    row = spark.createDataFrame([([f"Content-Disposition: attachment; filename={name}"],)], "headers array<string>")
    assert row.select(attachment_filename("headers")).first()[0] == name
    bad = list(archive_records(7, delivery(['1;"unclosed'], []), members=("Sites_Supports.csv",)))
    assert all(r["ok"] for r in bad)
    import csv
    limit = csv.field_size_limit(10)
    try:
        rows = list(archive_records(7, delivery([mast(1, "78000" * 9)], [])))
    finally:
        csv.field_size_limit(limit)
    assert [(r["ok"], r["member"]) for r in rows] == [(False, None)] and rows[0]["error"]


def test_gate_bounds_are_exact():
    assert scaled_bounds(0.35) == {"supports": (25200, 63000), "antennes": (840000, 1750000)}


def test_a_replayed_export_log_adds_nothing(spark, sf001, scratch):
    first = ledger.log_export_requests(spark, sf001, scratch).count()
    assert first == ledger.log_export_requests(spark, sf001, scratch).count() > 0
