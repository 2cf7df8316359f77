"""Predicting the operator of pending antenna rows whose band matches no allocation.

Live rows of tracked operators are the labelled examples; band ends (with their
middle and width), system, unit, antenna type and directivity are the features. Rows
with equal features and label are folded into one weighted example before training,
so the training set grows with the number of distinct bands and systems, not with
the number of antenna rows. A random forest (Spark ML) learns the operator; rows
whose antenne_id is a multiple of 5 are held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions.bands import rounded_end
from mastline.functions.text import is_pending
from mastline.operators.common import bounded_broadcast, operator_index, operator_name
from mastline.session import checkpoint_dir

NUMERIC_FEATURES = ("debut", "fin")
TEXT_FEATURES = ("systeme", "unite", "type_antenne", "directivite")
HOLDOUT_MODULUS = 5
HASHES = 1 << 20


def features(antennes: DataFrame, *kept: str) -> DataFrame:
    """Feature columns: numbers as doubles (-1 when missing), band middle and width,
    and each text as a hashed number, so that texts may take any number of values and none
    is gathered on the driver; ``kept`` names further columns to keep."""
    debut, fin = F.col("debut").cast("double"), F.col("fin").cast("double")
    return antennes.select(
        "antenne_id", "exploitant", *kept,
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}") for c in NUMERIC_FEATURES],
        F.coalesce((debut + fin) / 2, debut, fin, F.lit(-1.0)).alias("f_middle"),
        F.coalesce(fin - debut, F.lit(-1.0)).alias("f_width"),
        *[F.pmod(F.xxhash64(c), F.lit(HASHES)).cast("double").alias(f"t_{c}") for c in TEXT_FEATURES])


def labelled(antennes: DataFrame, operators: list[str]) -> DataFrame:
    """Live rows of tracked operators with their features and label (operator index)."""
    rows = antennes.where(~is_pending("exploitant")).withColumn(
        "label", operator_index("exploitant", operators).cast("double"))
    return features(rows.where(F.col("label").isNotNull()), "label")


def unmatched_pending(antennes: DataFrame, frequences: DataFrame) -> DataFrame:
    """Pending rows whose rounded band equals no allocation, or with a missing end."""
    pairs = frequences.select(F.col("debut").cast("bigint").alias("_d"), F.col("fin").cast("bigint").alias("_f")).distinct()
    pending = antennes.where(is_pending("exploitant")).withColumn("_d", rounded_end("debut")).withColumn(
        "_f", rounded_end("fin"))
    return pending.join(bounded_broadcast(pairs), ["_d", "_f"], "left_anti").drop("_d", "_f")


def pipeline(seed: int = 7) -> Pipeline:
    numeric = [f"f_{c}" for c in NUMERIC_FEATURES] + ["f_middle", "f_width"]
    assembler = VectorAssembler(inputCols=[*numeric, *(f"t_{c}" for c in TEXT_FEATURES)], outputCol="features")
    # Allocated bands sit side by side (927-937, 937-947, ...): fine bins let a split
    # fall exactly between neighbours.
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=20,
                                    maxDepth=14, maxBins=1024, seed=seed)
    return Pipeline(stages=[assembler, forest])


FEATURE_COLUMNS = [*(f"f_{c}" for c in NUMERIC_FEATURES), "f_middle", "f_width", *(f"t_{c}" for c in TEXT_FEATURES)]


def weighted(examples: DataFrame) -> DataFrame:
    """Equal examples folded into one row weighted by their number, per side of the split."""
    held = ((F.col("antenne_id") % HOLDOUT_MODULUS) == 0).alias("held")
    return examples.groupBy(held, "label", *FEATURE_COLUMNS).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def train(examples: DataFrame) -> tuple[PipelineModel, float, int, int]:
    """Fit on rows whose antenne_id is not a multiple of 5; accuracy on the others.
    Returns the model, the accuracy and the numbers of training and held-out rows."""
    checkpoint_dir(examples.sparkSession)
    folded = weighted(examples).checkpoint(eager=True)
    training, holdout = folded.where(~F.col("held")), folded.where(F.col("held"))
    model = pipeline().fit(training)
    scored = model.transform(holdout)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", weightCol="weight",
                                                 metricName="accuracy").evaluate(scored)
    sizes = folded.groupBy("held").agg(F.sum("weight").alias("n")).collect()
    n = {r.held: int(r.n) for r in sizes}
    return model, float(accuracy), n.get(False, 0), n.get(True, 0)


def predict(model: PipelineModel, targets: DataFrame, operators: list[str]) -> DataFrame:
    scored = model.transform(features(targets))
    return scored.select("antenne_id", operator_name(F.col("prediction").cast("int"), operators).alias("predicted"))
