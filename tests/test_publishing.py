"""The store of published versions, and rebuilding the register into it. Deliveries are made up for the tests."""

import datetime as dt

import pytest

from mastline.jobs import snapshots as jobs
from mastline.plans import publish as pub
from mastline.plans.rebuild import rebuild_and_publish
from mastline.sources import store
from mastline.sources.tables import read_tables
from tests.archives import delivery, downloads_frame
from tests.test_written_tables import antenna, frame, mast

NOW = dt.datetime(2026, 7, 6)
PENDING = "Antenne autorisée mais non activée"


@pytest.fixture()
def tables(spark):
    files = [(1, "EXPORT_B.zip", delivery([mast(1, "78000"), mast(2, "20100")], [antenna(1, "x ")] * 2 + [antenna(2, PENDING, "799,5;810,4")])),
             (2, "EXPORT_A.zip", delivery([mast(1, "92000"), mast(3, "00000"), mast(4, "00000"), mast(5, "97400")], [antenna(1, "Y"), antenna(3, "X")])),
             (3, None, delivery([mast(9, "78000")], [antenna(1, "X")])),
             (4, "EXPORT_C.zip", b"PK" + bytes(2000))]
    return {
        "downloads": downloads_frame(spark, files),
        "departements": frame(spark, "departements", [
            dict(dp_id=i, dp_numero=code, dp_nom=code, importer=1, dp_date_demande_export=NOW, dp_nbr_supports=7, dp_nbr_antennes=7, pays_id=1)
            for i, code in enumerate(("78", "2A", "974", "92"), 1)]),
        "frequences": frame(spark, "frequences", [dict(exploitant="Y", debut=800, fin=810)]),
        "exploitants": frame(spark, "exploitants", [dict(exploitant="X"), dict(exploitant="Y")])}


def matrix(spark, root):
    return {(r.support_id, r.exploitant): (r.nbr_antennes_activees, r.nbr_antennes_non_activees)
            for r in pub.read_published(spark, root, "supports_antennes").collect()}


RIGHT = {(1, "X"): (2, 0), (1, "Y"): (1, 0), (2, "X"): (0, 0), (2, "Y"): (0, 1), (3, "X"): (1, 0), (3, "Y"): (0, 0),
         (4, "X"): (0, 0), (4, "Y"): (0, 0), (5, "X"): (0, 0), (5, "Y"): (0, 0)}


def test_a_rebuilt_register_is_published_whole(spark, tables, scratch):
    root = f"{scratch}/published"
    for version in ("1", "2"):
        rebuild_and_publish(spark, tables, f"{scratch}/work{version}", root, version, NOW)
        assert matrix(spark, root) == RIGHT
    # Mast 3 is purged: its department reads as zero and it has an antenna. Mast 4 has none.
    masts = {r.support_id: (r.departement, r.archive) for r in pub.read_published(spark, root, "supports").collect()}
    assert masts == {1: ("92", "EXPORT_A.zip"), 2: ("2A", "EXPORT_B.zip"), 4: ("00", "EXPORT_A.zip"), 5: ("974", "EXPORT_A.zip")}
    assert sorted(r.support_id for r in pub.read_published(spark, root, "antennes").collect()) == [1, 1, 1, 2]
    ledger = {r.dp_numero: (r.dp_nbr_supports, r.dp_nbr_antennes, r.dp_date_demande_export, r.dp_date_import, r.dp_nom_fichier_zip)
              for r in pub.read_published(spark, root, "departements").collect()}
    assert ledger == {"78": (0, 0, None, None, None), "2A": (1, 1, None, NOW, "EXPORT_B.zip"), "974": (1, 0, None, None, None), "92": (1, 3, None, None, None)}
    assert pub.committed_versions(spark, root) == ["1", "2"]
    assert pub.read_published(spark, root, "supports", "1").count() == 4


def test_readers_keep_the_last_version_wherever_a_run_dies(spark, tables, scratch, monkeypatch):
    root, write, calls = f"{scratch}/published", store.write_table, []
    small = {"supports": tables["departements"], "antennes": tables["departements"], "supports_antennes": tables["departements"],
             "departements": tables["departements"]}
    pub.publish(spark, small, root, "old", bounds={"supports": (1, 9), "antennes": (1, 9)})
    monkeypatch.setattr(store, "write_table", lambda *a, **k: calls.append(a[1]) or write(*a, **k))
    pub.publish(spark, small, f"{scratch}/other", "counted", bounds={"supports": (1, 9), "antennes": (1, 9)})
    steps = len(calls)
    assert steps == 5
    for step in range(steps):
        left = [step]

        def dying(*a, **k):
            if not left[0]:
                raise OSError("killed")
            left[0] -= 1
            return write(*a, **k)

        monkeypatch.setattr(store, "write_table", dying)
        with pytest.raises(OSError):
            pub.publish(spark, small, root, f"new{step}", bounds={"supports": (1, 9), "antennes": (1, 9)})
        assert pub.committed_versions(spark, root) == ["old"]
        assert pub.read_published(spark, root, "supports").count() == 4


def test_the_log_keeps_failures_and_names_are_used_once(spark, tables, scratch):
    t = {"supports": tables["departements"], "antennes": tables["departements"]}
    fits, tight = {"supports": (1, 9), "antennes": (1, 9)}, {"supports": (1, 9), "antennes": (5, 9)}
    pub.publish(spark, t, scratch, "9", bounds=fits)
    pub.publish(spark, t, scratch, "10", bounds=tight)
    pub.publish(spark, t, scratch, "11", bounds=fits, n_missing=1)
    assert pub.current_version(spark, scratch) == "9"
    pub.publish(spark, {**t, "supports": t["supports"].limit(2)}, scratch, "8", bounds=fits)
    for version in ("8", "10"):
        with pytest.raises(FileExistsError):
            pub.publish(spark, t, scratch, version, bounds=fits)
    rows = {(r.version, r.table_name): tuple(r)[2:] for r in pub.publish_history(spark, scratch).collect()}
    assert rows == {
        ("9", "supports"): (4, 1, 9, True, True, False, None), ("9", "antennes"): (4, 1, 9, True, True, False, None),
        ("10", "supports"): (4, 1, 9, True, False, False, 4), ("10", "antennes"): (4, 5, 9, False, False, False, 4),
        ("11", "supports"): (4, 1, 9, True, False, False, 4), ("11", "antennes"): (4, 1, 9, True, False, False, 4),
        ("8", "supports"): (2, 1, 9, True, True, True, 4), ("8", "antennes"): (4, 1, 9, True, True, True, 4)}


def test_rebuilding_the_given_files(spark, sf001):
    found = jobs.rebuild_and_publish(spark, sf001)
    operators = read_tables(spark, sf001, "exploitants")["exploitants"].count()
    assert found.columns == [c.split()[0] for c in jobs.MATRIX_SCHEMA.split(", ")]
    assert found.count() == found.select("support_id").distinct().count() * operators > 0
