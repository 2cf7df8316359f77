"""Plan shape of the analytic jobs: no pair-generating joins, no row-at-a-time Python,
and lookups broadcast."""

import pytest
from mastline.operators.ingest import rows_by_mast
from mastline.sources.tables import read_tables


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_antenna_rows_are_matched_with_masts_unsorted(spark, sf001, how):
    t = read_tables(spark, sf001, "supports", "antennes")
    text = plan_text(rows_by_mast(t["antennes"], t["supports"].select("support_id"), how))
    assert "ShuffledHashJoin" in text and "Sort" not in text


EXACT_MASTS_SQL = """WITH l AS (
  SELECT DISTINCT a.support_id, e.exploitant FROM antennes a JOIN exploitants e
    ON strip_accents(lower(rtrim(a.exploitant, ' '))) = strip_accents(lower(rtrim(e.exploitant, ' ')))
  WHERE NOT coalesce(strip_accents(lower(rtrim(a.exploitant, ' '))) IN ('antenne autorisee mais non activee', 'antenne autoris'), false)
    AND a.support_id IN (SELECT support_id FROM supports)
)
SELECT e.exploitant, count(l.support_id) FROM exploitants e LEFT JOIN l ON l.exploitant = e.exploitant GROUP BY 1"""
