from mastline.jobs import prediction as jobs
from mastline.jobs.sqlparts import ROWS
from mastline.operators import prediction as ops
from mastline.operators.common import tracked_operators
from mastline.sources.tables import read_tables
from tests.compare import duckdb_rows

TARGETS_SQL = f"""WITH {ROWS}
SELECT count(*) FROM flagged f WHERE pending AND NOT EXISTS (
  SELECT 1 FROM frequences q WHERE q.debut = CAST(round(f.debut) AS BIGINT) AND q.fin = CAST(round(f.fin) AS BIGINT))"""


def test_held_out_accuracy_on_odd_rows(spark, odd):
    t = read_tables(spark, odd, "antennes", "frequences", "exploitants")
    operators = tracked_operators(t["exploitants"])
    model, accuracy, n_train, n_holdout = ops.train(ops.labelled(t["antennes"], operators))
    assert accuracy >= 0.9 and n_train > 0 and n_holdout > 0
    predicted = ops.predict(model, ops.unmatched_pending(t["antennes"], t["frequences"]), operators).collect()
    assert len(predicted) == duckdb_rows(odd, TARGETS_SQL)[1][0][0]
    assert all(r.predicted in operators for r in predicted)


def test_job_predicts_every_target_once(spark, sf001):
    out = jobs.predict_pending_operator(spark, sf001)
    rows = out.collect()
    assert len(rows) == duckdb_rows(sf001, TARGETS_SQL)[1][0][0]
    assert len({r.antenne_id for r in rows}) == len(rows) and all(r.predicted for r in rows)
