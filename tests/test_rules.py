import pytest
from pyspark.sql import functions as F

from mastline.functions.departments import final_department, is_numeric_zero
from mastline.functions.text import is_pending, name_key
from mastline.operators.antennas import infer_operator_by_band
from mastline.operators.departments import dominant_department


def test_pending_sentinel_variants(spark):
    texts = ["Antenne autorisée mais non activée", "ANTENNE AUTORISÉE MAIS NON ACTIVÉE",
             "Antenne autorisee mais non activee", "Antenne autorisée mais non activée   ", "Antenne autoris",
             " Antenne autoris", "Antenne autorisée", None, "ALTAIR MOBILE"]
    df = spark.createDataFrame([(t,) for t in texts], "exploitant string")
    got = [r.p for r in df.select(is_pending("exploitant").alias("p")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False]


def test_name_key_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("BORÉAL TÉLÉCOM",), ("Boreal Telecom  ",), (" Boreal Telecom",)], "n string")
    keys = [r.k for r in df.select(name_key("n").alias("k")).collect()]
    assert keys[0] == keys[1] != keys[2]


def test_numeric_zero(spark):
    codes = ["00", "", "AB", "2A", None, "0", " 0", "01", "10"]
    df = spark.createDataFrame([(c,) for c in codes], "d string")
    got = [r.z for r in df.select(is_numeric_zero(F.col("d")).alias("z")).collect()]
    assert got == [True, True, True, False, False, True, True, False, False]


def test_final_department_rules(spark):
    rows = [(None, "78000"), ("", "97400"), ("97", "97411"), (None, "20137"), (None, "20200"), (None, "20000"),
            (None, "98000"), ("92", "20100"), ("AB", "1000"), (None, None), ("", "")]
    df = spark.createDataFrame(rows, "departement string, code_postal string")
    got = [r.d for r in df.select(final_department().alias("d")).collect()]
    assert got == ["78", "974", "974", "2A", "2B", "20", "98", "2A", "AB", None, ""]


def test_dominant_department_ties_go_to_lowest(spark):
    rows = [("a", None, "78000"), ("a", None, "92000"), ("b", None, None), ("b", None, None), ("b", None, "75001"),
            ("c", "78", "78000")]
    df = spark.createDataFrame(rows, "archive string, departement string, code_postal string")
    got = {r.archive: (r.departement, r.n, r.n_rows) for r in dominant_department(df).collect()}
    assert got == {"a": ("78", 1, 2), "b": ("75", 1, 3)}


def test_ambiguous_band_fails_only_when_used(spark):
    bands = spark.createDataFrame([("X", 100, 110), ("Y", 100, 110), ("Z", 200, 210)], "exploitant string, debut int, fin int")
    unused = spark.createDataFrame([(1, "Antenne autoris", 200.2, 209.6, 1)],
                                   "antenne_id bigint, exploitant string, debut double, fin double, activee int")
    unused = unused.select("antenne_id", "exploitant", F.col("debut").cast("decimal(12,4)").alias("debut"),
                           F.col("fin").cast("decimal(12,4)").alias("fin"), "activee")
    assert [r.exploitant for r in infer_operator_by_band(unused, bands).collect()] == ["Z"]
    used = unused.withColumn("debut", F.lit(99.5).cast("decimal(12,4)")).withColumn("fin", F.lit(110).cast("decimal(12,4)"))
    with pytest.raises(Exception, match="ambiguous"):
        infer_operator_by_band(used, bands).collect()


def test_half_rounds_away_from_zero(spark):
    bands = spark.createDataFrame([("A", 791, 801), ("B", 790, 800)], "exploitant string, debut int, fin int")
    rows = spark.createDataFrame([(1, "Antenne autoris", 790.5, 800.5, 1)],
                                 "antenne_id bigint, exploitant string, debut double, fin double, activee int")
    rows = rows.select("antenne_id", "exploitant", F.col("debut").cast("decimal(12,4)").alias("debut"),
                       F.col("fin").cast("decimal(12,4)").alias("fin"), "activee")
    assert [r.exploitant for r in infer_operator_by_band(rows, bands).collect()] == ["A"]


def test_band_recovery_by_shuffle_matches_broadcast(spark, sf01):
    from mastline.operators.antennas import with_recovered_operator
    from mastline.sources.tables import read_tables
    t = read_tables(spark, sf01, "antennes", "frequences")
    rows = t["antennes"].select("antenne_id", "exploitant", "debut", "fin")
    broadcast = with_recovered_operator(rows, t["frequences"])
    shuffled = with_recovered_operator(rows, t["frequences"], max_broadcast_rows=0)
    assert "Union" in shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert shuffled.count() == rows.count()
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_ambiguous_band_fails_on_the_shuffled_path(spark):
    from mastline.operators.antennas import with_recovered_operator
    bands = spark.createDataFrame([("X", 100, 110), ("Y", 100, 110)], "exploitant string, debut int, fin int")
    rows = spark.createDataFrame([("Antenne autoris", 100.0, 110.0), ("ALTAIR MOBILE", None, None)],
                                 "exploitant string, debut double, fin double")
    with pytest.raises(Exception, match="ambiguous"):
        with_recovered_operator(rows, bands, max_broadcast_rows=0).collect()
