"""Operator prediction for pending antenna rows that band recovery cannot resolve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mastline.operators import prediction as ops
from mastline.operators.common import tracked_operators
from mastline.session import work_root
from mastline.sources import store
from mastline.sources.tables import read_tables

MIN_ACCURACY = 0.9


def predict_pending_operator(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """Train on live rows, report held-out accuracy, keep the versioned model and
    predict the operator of every unresolved pending row."""
    t = read_tables(spark, folder, "antennes", "frequences", "exploitants")
    operators = tracked_operators(t["exploitants"])
    examples = store.persist(ops.labelled(t["antennes"], operators),
                             store.join(work_root(spark, "predict_pending_operator"), "examples"))
    model, accuracy, n_train, n_holdout = ops.train(examples)
    version = version or dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S")
    root = store.join(work_root(spark, "predict_pending_operator"), "models", version)
    model.write().overwrite().save(store.join(root, "model"))
    report = spark.createDataFrame([(version, accuracy, n_train, n_holdout, accuracy >= MIN_ACCURACY)],
                                   "version string, accuracy double, n_train bigint, n_holdout bigint, ok boolean")
    store.write_table(report, store.join(root, "report"))
    if accuracy < MIN_ACCURACY:
        raise RuntimeError(f"held-out accuracy {accuracy:.3f} is below {MIN_ACCURACY}")
    targets = ops.unmatched_pending(t["antennes"], t["frequences"])
    return ops.predict(model, targets, operators)
