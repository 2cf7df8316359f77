import pytest
from pyspark.sql import functions as F

from mastline.jobs import post_import as jobs
from mastline.plans.post_import import post_import
from mastline.sources.tables import read_tables


def test_outputs_are_consistent(spark, sf001, scratch):
    tables = read_tables(spark, sf001, *jobs.INPUTS)
    result = post_import(tables, scratch)
    n_masts = tables["supports"].select("support_id").distinct().count()
    n_ops = tables["exploitants"].count()
    assert result.matrix.count() == n_masts * n_ops
    assert result.antennes.count() <= tables["antennes"].count()
    ledger = result.departements.agg(F.sum("dp_nbr_supports"), F.sum("dp_nbr_antennes")).first()
    assert ledger[0] <= result.supports.count()
    assert result.departements.count() == tables["departements"].count()
    pending_left = result.antennes.where((F.col("activee") == 0) & F.col("exploitant").startswith("Antenne")).count()
    assert pending_left == 0
