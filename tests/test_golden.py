"""Ten masts worked out by hand through the whole weekly post-import."""

from decimal import Decimal

from pyspark.sql import functions as F

from mastline.plans.post_import import post_import
from mastline.sources.tables import SCHEMAS, column_names

PENDING = "Antenne autorisée mais non activée"
# Operators, allocations and masts made up for the test.
OPERATORS = ["OP_A", "OP_B", "OP_C", "OP_D"]
BANDS = [("OP_A", 700, 710), ("OP_B", 800, 810), ("OP_C", 900, 910), ("OP_D", 1000, 1010), ("OP_A", 1100, 1110)]
MASTS = {1: "78000", 2: "78100", 3: "92000", 4: "20137", 5: "20200", 6: "20000", 7: "97400", 8: "00000",
         9: "00000", 10: "01000"}
ANTENNAS = [(1, "OP_A", "700", "710"), (1, "OP_A", "1100", "1110"), (1, PENDING, "799.6", "810.4"),
            (3, "Antenne autoris", "900", "910"), (4, PENDING, "700.5", "710"), (5, "RESEAU PRIVE", "453", "456"),
            (6, "OP_B", "800", "810"), (7, "OP_D", "1000", "1010"), (8, "OP_A", "700", "710"),
            (10, PENDING, "702", "708")]


def ledger_code(i: int) -> str:
    if i < 20:
        return f"{i:02d}"
    if i == 20:
        return "2A"
    if i == 21:
        return "2B"
    if i < 97:
        return str(i - 1)
    return "976" if i == 102 else str(i + 873)


def tables(spark):
    def frame(name, rows):
        cols = column_names(name)
        full = [{c: r.get(c) for c in cols} for r in rows]
        return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS[name])

    supports = frame("supports", [dict(support_id=k, code_postal=v, longitude=Decimal("2.000000"),
                                       latitude=Decimal("48.000000"), archive="EXPORT_1.zip", row_no=k + 1)
                                  for k, v in MASTS.items()])
    antennes = frame("antennes", [dict(antenne_id=i, support_id=s, exploitant=e, debut=Decimal(d), fin=Decimal(f),
                                       activee=1, archive="EXPORT_1.zip", row_no=i)
                                  for i, (s, e, d, f) in enumerate(ANTENNAS, start=1)])
    ledger = frame("departements", [dict(dp_id=i, dp_numero=ledger_code(i), dp_nom=ledger_code(i), importer=1,
                                         dp_nbr_supports=0, dp_nbr_antennes=0, pays_id=1)
                                    for i in range(1, 103) if i != 97])
    return {"supports": supports, "antennes": antennes, "departements": ledger,
            "frequences": spark.createDataFrame(BANDS, SCHEMAS["frequences"]),
            "exploitants": spark.createDataFrame([(o,) for o in OPERATORS], SCHEMAS["exploitants"])}


def test_golden_post_import(spark, scratch):
    result = post_import(tables(spark), scratch)
    matrix = result.matrix.collect()
    assert len(matrix) == 40
    cells = {(r.support_id, r.exploitant): (r.nbr_antennes_activees, r.nbr_antennes_non_activees)
             for r in matrix if r.nbr_antennes_activees or r.nbr_antennes_non_activees}
    assert cells == {(1, "OP_A"): (2, 0), (1, "OP_B"): (0, 1), (3, "OP_C"): (0, 1), (6, "OP_B"): (1, 0),
                     (7, "OP_D"): (1, 0), (8, "OP_A"): (1, 0)}
    assert sorted(r.support_id for r in result.supports.collect()) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert result.antennes.count() == 9
    departments = {r.support_id: r.departement for r in result.supports.collect()}
    assert departments == {1: "78", 2: "78", 3: "92", 4: "2A", 5: "2B", 6: "20", 7: "974", 9: "00", 10: "01"}
    totals = {r.dp_numero: (r.dp_nbr_supports, r.dp_nbr_antennes)
              for r in result.departements.collect() if r.dp_nbr_supports or r.dp_nbr_antennes}
    assert totals == {"78": (2, 3), "01": (1, 1), "2A": (1, 1), "2B": (1, 1), "92": (1, 1), "974": (1, 1)}
    pending = {r.antenne_id: (r.activee, r.exploitant) for r in result.antennes.where(F.col("activee") == 0).collect()}
    assert pending == {3: (0, "OP_B"), 4: (0, "OP_C"), 5: (0, None), 10: (0, None)}


def test_golden_purge_first_drops_purged_rows(spark, scratch):
    result = post_import(tables(spark), scratch, purge_first=True)
    assert result.matrix.count() == 36
    assert result.matrix.where("support_id = 8").count() == 0
