"""A fraud score per application, learned from its signals with Spark ML.

Training and scoring are distributed Spark ML stages (gradient-boosted trees
over an assembled feature vector); rows are split into train and test by a
stable hash of the application id, so every run uses the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.storage import stored

NUMERIC = ["requested_amount", "app_lat", "app_lon", "home_distance_km", "travel_km_from_prev",
           "hours_from_prev", "implied_speed_kmh", "device_app_count", "device_customer_count"]
FLAGS = ["impossible_travel_flag", "location_mismatch_flag", "foreign_ip_flag", "device_ring_flag"]
CATEGORICAL = ["channel", "credit_score_band", "decision"]
TEST_PERCENT = 20
#: Training rows that one task keeps in memory.
ROWS_AT_ONCE = 200_000


def _features(signals: DataFrame) -> DataFrame:
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC}
    cols.update({f: F.col(f).cast("double") for f in FLAGS})
    cols.update({c: F.coalesce(F.col(c), F.lit("?")) for c in CATEGORICAL})
    cols["label"] = F.col("is_fraud").cast("double")
    cols["in_test"] = (F.pmod(F.xxhash64("application_id"), F.lit(100)) < TEST_PERCENT)
    return signals.withColumns(cols)


def fraud_pipeline(max_iter: int = 30, max_depth: int = 5) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    asm = VectorAssembler(inputCols=NUMERIC + FLAGS + [f"{c}_ix" for c in CATEGORICAL],
                          outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter,
                        maxDepth=max_depth, maxBins=64, seed=7)
    return Pipeline(stages=idx + [asm, gbt])


def spread(rows: DataFrame, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Deal many rows to tasks of about ``at_once`` each; the trees keep them in memory, where they take more room than in files."""
    tasks = rows.count() // at_once + 1
    return rows.repartition(tasks, "application_id") if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def train_fraud_model(signals: DataFrame, model_path: str | None = None):
    """Fit on the training split; return (model, test AUC, scored rows).

    Scored rows are (application_id, fraud_score, in_test) for every signal row.
    With ``model_path`` the fitted pipeline is saved there.
    """
    # Indexers, trees and evaluation all read the rows; compute the signals once.
    data = stored(_features(signals), "model-features")
    model = fraud_pipeline().fit(spread(data.where(~F.col("in_test"))))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data).withColumn("fraud_score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored.where(F.col("in_test")))
    return model, auc, scored.select("application_id", "fraud_score", "in_test")


def score(model: PipelineModel, signals: DataFrame) -> DataFrame:
    """Score new signal rows with a saved pipeline."""
    return (model.transform(_features(signals))
            .select("application_id", vector_to_array("probability")[1].alias("fraud_score"), "in_test"))
