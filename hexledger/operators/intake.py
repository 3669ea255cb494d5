"""Scoring of applications as they come in, by a model that learned from earlier months only."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.geo import haversine_km, ratio
from hexledger.operators.history import point_in_time_features, running_sums
from hexledger.sources.tables import repeated_apart
from hexledger.storage import stored

#: What is known of an application when it is submitted, all as numbers. Counts of busy devices and cells only
#: grow, so a model of earlier months would misread them; it learns from their share of fraud instead.
FEATURES = ("requested_amount", "app_lat", "app_lon", "home_km", "foreign_ip", "no_device", "hour", "customer_applications",
            "customer_fraud", "device_fraud_share", "cell_fraud_share", "age", "days_since_joining", "km_since_last",
            "hours_since_last", "speed_since_last")


def intake_features(feed: DataFrame, borrowers: DataFrame, home_country: str = "ID") -> DataFrame:
    """Features of each application from its first version, its borrower and what had arrived before it.

    Decisions and labels of the application itself are left out. ``is_fraud`` is
    its latest label, to learn from or to judge by. Unknown values are -1.
    """
    facts = ("customer_id", "event_ts", "ingested_at", "requested_amount", "app_lat", "app_lon", "ip_country")
    once, more = repeated_apart(feed.select("application_id", *facts), ["application_id"])
    first = stored(more.groupBy("application_id").agg(F.min_by(F.struct(*facts), "ingested_at").alias("v"))
                   .select("application_id", "v.*").unionByName(once), "first-deliveries")
    home = borrowers.select("customer_id", "home_lat", "home_lon", "age", "join_date")
    rows = (point_in_time_features(feed).join(first.drop("customer_id", "event_ts"), "application_id").join(home, "customer_id", "left")
            .join(_last_known(first), "application_id", "left")
            .withColumns({"km_since_last": haversine_km("last.app_lat", "last.app_lon", "app_lat", "app_lon"),
                          "hours_since_last": F.timestamp_diff("SECOND", F.col("last.event_ts"), F.col("event_ts")) / 3600})
            .withColumns({
                "home_km": haversine_km("home_lat", "home_lon", "app_lat", "app_lon"), "hour": F.hour("event_ts"),
                "foreign_ip": F.col("ip_country") != home_country, "no_device": F.col("device_id").isNull(),
                "device_fraud_share": ratio("device_fraud", "device_applications"), "cell_fraud_share": ratio("cell_fraud", "cell_applications"),
                "speed_since_last": ratio("km_since_last", "hours_since_last"), "days_since_joining": F.datediff("event_ts", "join_date")}))
    return rows.select("application_id", "event_ts", "is_fraud", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES])


def _last_known(first: DataFrame) -> DataFrame:
    """Time and place of the customer's latest other application that had arrived before each one was made."""
    place = F.struct("event_ts", "app_lat", "app_lon")
    arrivals = first.where(F.col("app_lat").isNotNull()).select("customer_id", F.col("ingested_at").alias("at"), place.alias("last"))
    asked = first.select("customer_id", F.col("event_ts").alias("at"), "application_id")
    events = stored(asked.unionByName(arrivals, allowMissingColumns=True), "arrivals")
    known = running_sums(events, ["customer_id"], ["at", F.col("application_id").isNull()], largest=["last"])
    return known.where(F.col("application_id").isNotNull()).select("application_id", "last")


def score_at_intake(feed: DataFrame, borrowers: DataFrame, folder: str, cut_off: str = "2025-10-01") -> DataFrame:
    """Train on what was known at ``cut_off``, save the model, and score all later applications with the saved one.

    ``<folder>/model`` has the model and ``<folder>/quality`` the area under
    its ROC curve over the scored applications.
    """
    cut = F.lit(cut_off).cast("timestamp_ntz")
    known = feed.where(F.col("ingested_at") < cut).groupBy("application_id").agg(F.max_by("is_fraud", "ingested_at").alias("known_fraud"))
    rows = stored(intake_features(feed, borrowers).join(known, "application_id", "left"), "intake-features")
    learned = rows.where((F.col("event_ts") < cut) & F.col("known_fraud").isNotNull()).withColumn("label", F.col("known_fraud").cast("double"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, subsamplingRate=0.8, seed=7)
    (Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(learned)
     .write().overwrite().save(f"{folder}/model"))
    later = rows.where(F.col("event_ts") >= cut).withColumn("label", F.col("is_fraud").cast("double"))
    scored = stored(PipelineModel.load(f"{folder}/model").transform(later)
                    .select("application_id", "event_ts", vector_to_array("probability")[1].alias("fraud_score"), "label"), "intake-scores")
    area = BinaryClassificationEvaluator(rawPredictionCol="fraud_score").evaluate(scored)
    feed.sparkSession.createDataFrame([(area,)], "area_under_roc double").write.mode("overwrite").json(f"{folder}/quality")
    return scored.drop("label")
