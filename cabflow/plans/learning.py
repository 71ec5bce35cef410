"""Learned models over the trip facts: fare estimation and tip likelihood.

Both train with Spark ML on trips picked up before a cut-off date and are
evaluated on later trips, so the score reflects predicting the future rather
than memorising it.  Feature preparation is DataFrame expressions; training
and scoring are distributed by Spark ML, and the fitted pipeline is saved to
a new path (an existing path is never replaced) so that other jobs can load
it and score new trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds
from cabflow.operators.percentiles import continuous_percentiles

SPLIT_DATE = "2020-07-01"


def trip_features(facts: DataFrame) -> DataFrame:
    """Numeric features a trip has before it is paid: distance, duration,
    end zones, pickup hour and weekday, and service."""
    return facts.select(
        "*",
        F.col("trip_distance").cast("double").alias("f_distance"),
        duration_seconds("pickup_datetime", "dropoff_datetime").cast("double").alias("f_duration"),
        F.col("pickup_locationid").cast("double").alias("f_pickup_zone"),
        F.col("dropoff_locationid").cast("double").alias("f_dropoff_zone"),
        F.hour("pickup_datetime").cast("double").alias("f_hour"),
        F.dayofweek("pickup_datetime").cast("double").alias("f_weekday"),
        (F.col("service_type") == "Yellow").cast("double").alias("f_yellow"),
    )


FARE_FEATURES = ["f_distance", "f_duration", "f_pickup_zone", "f_dropoff_zone", "f_hour", "f_weekday", "f_yellow"]


def _split(df: DataFrame, split_date: str) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(split_date).cast("timestamp_ntz")
    return df.where(F.col("pickup_datetime") < cut), df.where(F.col("pickup_datetime") >= cut)


def fare_estimate(facts: DataFrame, model_path: str, split_date: str = SPLIT_DATE,
                  max_iter: int = 20, max_depth: int = 6, seed: int = 11) -> DataFrame:
    """Train a gradient-boosted fare model and report holdout error.

    Trips with a positive fare and distance and a duration of 1 minute to 3
    hours are used.  Output, one row: test_trips, mae of the model and
    baseline_mae of predicting each trip's service median training fare.
    """
    t = trip_features(facts).where(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("f_duration").between(60, 3 * 3600)
    ).withColumn("label", F.col("fare_amount").cast("double"))
    train, test = _split(t, split_date)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FARE_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                     seed=seed, lossType="absolute"),
    ])
    model = pipe.fit(train)
    model.write().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    medians = continuous_percentiles(train, ["service_type"], "label", {"median_fare": 0.5})
    scored = scored.join(F.broadcast(medians), "service_type", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("test_trips"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.col("median_fare") - F.col("label"))).alias("baseline_mae"),
    )


TIP_FEATURES = ["f_distance", "f_duration", "f_pickup_zone", "f_dropoff_zone", "f_hour", "f_weekday",
                "f_yellow", "f_fare"]

# L1 strengths tried for the tip model; the last one zeroes every coefficient,
# leaving the training tip rate as the score for every trip.
TIP_REGULARIZATION = (0.0005, 0.005, 0.05, 10.0)


def _auc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC", numBins=0).evaluate(scored)


def _tip_pipeline(reg: float) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=TIP_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=1.0,
                           standardization=True, maxIter=50),
    ])


def null_auc_standard_error(positives: int, negatives: int) -> float:
    """Standard error of the AUC of an uninformative score (Mann-Whitney statistic under the null)."""
    if positives == 0 or negatives == 0:
        return float("inf")
    return ((positives + negatives + 1) / (12.0 * positives * negatives)) ** 0.5


def tip_likelihood(facts: DataFrame, model_path: str, split_date: str = SPLIT_DATE,
                   validation_date: str = "2020-01-01", z: float = 2.0) -> DataFrame:
    """Train a classifier for whether a card-paid trip is tipped; report holdout AUC.

    Tip and total amounts are not features.  The L1 strength of a logistic
    regression is chosen on trips from ``validation_date`` to ``split_date``
    after fitting on earlier ones; unless a model beats chance there by ``z``
    standard errors of an uninformative score's AUC, the intercept-only model
    (the training tip rate) is kept.
    The chosen setting is refitted on all training trips and saved.

    Output, one row: test_trips, positive_share (tipped share of test trips)
    and auc (area under the ROC curve of the model's scores on test trips).
    """
    t = trip_features(facts).where(
        (F.col("payment_type_description") == "Credit card") & (F.col("fare_amount") > 0)
    ).withColumn("f_fare", F.col("fare_amount").cast("double")).withColumn(
        "label", (F.coalesce(F.col("tip_amount"), F.lit(0)) > 0).cast("double")
    ).na.fill(0.0, subset=TIP_FEATURES)
    train, test = _split(t, split_date)
    fit_part, valid_part = _split(train, validation_date)
    counts = valid_part.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).collect()[0]
    positives = int(counts["p"] or 0)
    se = null_auc_standard_error(positives, int(counts["n"]) - positives)
    best_reg, best_auc = TIP_REGULARIZATION[-1], 0.5 + z * se
    for reg in TIP_REGULARIZATION[:-1]:
        # Candidates are scored from their saved form, which carries no training summary.
        candidate = f"{model_path.rstrip('/')}-candidate-{reg}"
        _tip_pipeline(reg).fit(fit_part).write().save(candidate)
        auc = _auc(PipelineModel.load(candidate).transform(valid_part))
        if auc > best_auc:
            best_reg, best_auc = reg, auc
    model = _tip_pipeline(best_reg).fit(train)
    model.write().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_trips"),
        F.avg("label").alias("positive_share"),
    ).withColumn("auc", F.lit(float(_auc(scored))))
