import datetime as dt
from decimal import Decimal
from mastline.operators import ingest as ops
from mastline.sources import archives as arc
from tests.archives import delivery, downloads_frame, zip_bytes

# Delivered rows made up for the test; the first mast line carries a Latin-1 accent,
# an apostrophe, a quoted ';', a doubled quote and an embedded newline.
SUPPORTS_A = [
    '101;2,5;48.1;"48°N";78001;"L\'Étang;Nord";"12 rue ""du"" Parc\nBât B";78000;Élancourt;Pylône;12,5;Orange',
    '102;;48.2;x;78002;;;78100;Trappes;Mât;;',
    '103;abc;48.3;x;78003;;;78100;Trappes;Mât;3;',
    '104;2.1;48.4;x;78004',
]
ANTENNAS_A = [
    '101;5;Antenne autorisée mais non activée;Panneau;9;1,5;Directif;120;30;LTE 800;799,6;810,4;MHz',
    '101;5;ALTAIR MOBILE;Panneau;9;1.5;Directif;120;30;LTE 800;791;801;MHz',
    '102;x;ALTAIR MOBILE;Panneau;9;1.5;Directif;120;30;LTE 800;791;801;MHz',
]
SUPPORTS_B = ['101;9;9;y;1;;;92000;Autre;Mât;1;', '105;1;1;y;1;;;92000;Autre;Mât;1;']
ANTENNAS_B = ['105;1;BORÉAL TÉLÉCOM;Panneau;1;1;Directif;1;1;GSM;1;2;MHz']


def sample(spark):
    return downloads_frame(spark, [
        (1, "EXPORT_B.zip", delivery(SUPPORTS_B, ANTENNAS_B)),
        (2, "dir/EXPORT_A.zip", delivery(SUPPORTS_A, ANTENNAS_A)),
        (3, "EXPORT_C.zip", b"PK\x03\x04 truncated" + b"\x00" * 1200),
        (4, "EXPORT_D.zip", zip_bytes({"Sites_Supports.csv": "h\n1;2\n"})),
        (5, None, b""),
    ])


def test_records_and_error_rows(spark):
    rows = arc.read_export_archives(sample(spark)).collect()
    errors = {r.download_id: r.error for r in rows if not r.ok}
    assert set(errors) == {3, 4, 5} and all(errors.values())
    assert not any(r.member for r in rows if not r.ok)
    a = {(r.member, r.row_no): r.fields for r in rows if r.download_id == 2}
    assert a[("Sites_Supports.csv", 2)][5] == "L'Étang;Nord"
    assert a[("Sites_Supports.csv", 2)][6] == '12 rue "du" Parc\r\nBât B'
    assert a[("Sites_Supports.csv", 3)][5] == ""
    assert min(n for m, n in a) == 2


def test_typed_supports(spark):
    p = ops.parsed(sample(spark))
    got = {(r.download_id, r.row_no): r for r in p["supports"].collect()}
    assert set(d for d, _ in got) == {1, 2}
    r = got[(2, 2)]
    assert r.accepted and r.longitude == Decimal("2.500000") and r.hauteur == 12.5 and r.commune == "Élancourt"
    assert got[(2, 3)].accepted and got[(2, 3)].longitude is None and got[(2, 3)].lieu_dit == ""
    assert not got[(2, 4)].accepted and got[(2, 4)].support_id is None
    assert not got[(2, 5)].accepted
    ants = {(r.download_id, r.row_no): r for r in p["antennes"].collect()}
    assert ants[(2, 2)].accepted and ants[(2, 2)].debut == Decimal("799.6000")
    assert ants[(2, 2)].exploitant == "Antenne autorisée mais non activée"
    assert not ants[(2, 4)].accepted


def test_first_delivery_wins_and_append_ids(spark):
    p = ops.parsed(sample(spark))
    first = {r.support_id: r.archive for r in ops.first_per_mast(p["supports"], ["code_postal"]).collect()}
    assert first == {101: "EXPORT_A.zip", 102: "EXPORT_A.zip", 105: "EXPORT_B.zip"}
    rows = ops.new_antenna_rows(p["antennes"], 41, dt.datetime(2026, 7, 1)).collect()
    ids = [r.antenne_id for r in rows]
    assert len(ids) == len(set(ids)) == 3 and min(ids) >= 41
    assert all(r.activee == 1 for r in rows)
