"""Detection of steps from device and phone readings.

A random forest learns from labelled training rows. It only counts rows, so the same rows
give the same model in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("distancefromobject", "x", "y", "z")
#: Stands for a missing value; far from all readings, so that trees can tell it apart.
MISSING = -1000.0


def agreed_labels(labels: DataFrame) -> DataFrame:
    """One row per device and instant whose labels agree; undecided ones don't count."""
    decided = labels.dropna(subset=["serialnumber", "sensorreadingtime", "is_step"])
    return decided.groupBy("serialnumber", "sensorreadingtime").agg(
        F.min("is_step").alias("is_step"), F.max("is_step").alias("_most")
    ).where(F.col("is_step") == F.col("_most")).drop("_most")


def hold_out(rows: DataFrame, share: float = 0.25) -> DataFrame:
    """Add ``held_out``: true for all rows of about ``share`` of the labelled devices.

    Devices are taken by their serial's hash, so labels don't decide which. Of several
    labelled devices at least one is held out, and a single one never.
    """
    order = F.xxhash64("serialnumber")
    devices = rows.where(F.col("is_step").isNotNull()).select(order.alias("order")).distinct()
    # A share of exact hashes: a high accuracy keeps it exact for up to that many devices.
    found = devices.agg(F.percentile_approx("order", share, 100_000).alias("last"), F.count("*").alias("devices")).first()
    several = found["devices"] > 1
    return rows.withColumn("held_out", F.coalesce(order <= F.lit(found["last"]), F.lit(False)) if several else F.lit(False))


def train(labelled: DataFrame, trees: int = 40, depth: int = 6) -> PipelineModel | None:
    """Fit the detector; None if the rows lack steps or non-steps."""
    if labelled.select("is_step").distinct().count() < 2:
        return None
    filled = ", ".join(f"coalesce(nanvl(cast({name} as double), null), {MISSING}) as _{name}" for name in FEATURES)
    prepared = SQLTransformer(statement=f"select *, {filled} from __THIS__")
    vector = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="all", seed=7,
    )
    rows = labelled.select(*FEATURES, F.col("is_step").cast("double").alias("_label"))
    # Equal rows in equal partitions and order, since trees draw their samples by position.
    partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)
    return Pipeline(stages=[prepared, vector, forest]).fit(placed)


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add ``step_probability``; NULL without a model. Works on streams too."""
    if model is None:
        return rows.withColumn("step_probability", F.lit(None).cast("double"))
    return model.transform(rows).select(*rows.columns, vector_to_array("_probability")[1].alias("step_probability"))


def quality(scored: DataFrame) -> DataFrame:
    """One row on the held-out devices: steps, non-steps, and the share of their pairs in
    which the step has the higher probability (ties half)."""
    held = scored.where("held_out and is_step is not null and step_probability is not null")
    counts = held.agg(F.count_if("is_step").alias("steps"), F.count_if(~F.col("is_step")).alias("non_steps"))
    row = counts.first()
    ranked = None
    if row["steps"] and row["non_steps"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="step_probability", labelCol="_label", numBins=0)
        ranked = evaluator.evaluate(held.withColumn("_label", F.col("is_step").cast("double")))
    return counts.withColumn("ranked_right", F.lit(ranked).cast("double"))
