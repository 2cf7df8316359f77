"""The matrix with far more tracked operators than a country has."""

from pyspark.sql import functions as F

from mastline.operators import matrix as mx
from mastline.operators.common import tracked_operators

MANY = 1_500


def test_matrix_of_many_operators(spark):
    operators = tracked_operators(spark.range(MANY).select(F.format_string("Opérateur %04d", "id").alias("exploitant")))
    assert len(operators) == MANY
    masts = spark.createDataFrame([(1,), (2,), (3,)], "support_id long")
    rows = spark.createDataFrame(
        [(1, "OPERATEUR 0000 "), (1, "opérateur 0000"), (1, "Opérateur 1499"), (1, "someone else"), (1, None),
         (2, "Antenne autorisée mais non activée")],
        "support_id long, exploitant string").selectExpr("*", "700.25D AS debut", "710D AS fin")
    bands = spark.createDataFrame([("opérateur 0777", 700, 710)], "exploitant string, debut int, fin int")
    counts = mx.antenna_counts_by_mast(rows, bands, operators)
    assert {r.support_id: r.n_rows for r in counts.collect()} == {1: 5, 2: 1}
    found = {(1, "Opérateur 0000", 2, 0), (1, "Opérateur 1499", 1, 0), (2, "Opérateur 0777", 0, 1)}
    assert {tuple(r) for r in mx.sparse_matrix(masts, counts, operators, ["support_id"]).collect()} == found
    dense = mx.dense_matrix(masts, counts, operators, ["support_id"]).collect()
    assert len(dense) == 3 * MANY and {tuple(r) for r in dense if r[2] or r[3]} == found


def test_matrix_without_operators(spark):
    masts = spark.createDataFrame([(1,)], "support_id long")
    rows = spark.createDataFrame([(1, "A", 1.0, 2.0)], "support_id long, exploitant string, debut double, fin double")
    counts = mx.antenna_counts_by_mast(rows, None, [])
    assert counts.first().n_rows == 1
    assert mx.dense_matrix(masts, counts, [], ["support_id"]).isEmpty()
    assert mx.sparse_matrix(masts, counts, [], ["support_id"]).isEmpty()
