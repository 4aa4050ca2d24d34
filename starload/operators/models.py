"""Learned models over the fact: a cardiovascular risk score and patient risk profiles.

Both are Spark ML pipelines, so fitting runs as distributed passes over the rows
(gradient steps of a logistic regression, Lloyd iterations of k-means) and scoring
is a projection; no rows are gathered on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RISK_FEATURES = ["ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "age", "sex"]

# Plausible ranges the pressure features are clipped to before scaling, so that mistyped
# readings (a pressure of 14000) do not dominate a linear model.
PRESSURE_CLIP = {"ap_hi": (60, 250), "ap_lo": (30, 180)}

# Some senders give the age in days; an age above this many years is read as days.
MAX_AGE_YEARS = 150


def _model_inputs(rows: DataFrame, features: list[str]) -> DataFrame:
    cols = []
    for c in features:
        v = F.col(c).cast("double")
        if c == "age":
            v = F.when(v > MAX_AGE_YEARS, v / 365.25).otherwise(v)
        if c in PRESSURE_CLIP:
            lo, hi = PRESSURE_CLIP[c]
            v = F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi)))
        cols.append(v.alias(f"_f_{c}"))
    return rows.select("*", *cols)


def _feature_stages(features: list[str]) -> list:
    raw = [f"_f_{c}" for c in features]
    filled = [f"_i_{c}" for c in features]
    return [
        Imputer(inputCols=raw, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
    ]


def held_out(patient_id: F.Column) -> F.Column:
    """Rows kept out of training: patients whose id is divisible by 5."""
    return (patient_id % 5) == 0


def cardio_risk_model(fact_current: DataFrame, model_path: str) -> DataFrame:
    """Fit a logistic regression of ``cardio`` on readings and patient attributes.

    Trains on patients not held out, saves the fitted pipeline to ``model_path`` and
    returns every held-out row with its features, label and ``probability`` of cardio 1.
    Missing feature values are filled with the training median.
    """
    rows = fact_current.where(F.col("cardio").isin(0, 1) & F.col("patient_id").isNotNull())
    data = _model_inputs(rows, RISK_FEATURES).withColumn("_label", F.col("cardio").cast("double"))
    pipeline = Pipeline(stages=_feature_stages(RISK_FEATURES) + [
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.001),
    ])
    # the imputer, the scaler and the solver each pass over the training rows: keep them
    train = data.where(~held_out(F.col("patient_id"))).persist()
    model = pipeline.fit(train)
    train.unpersist()
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(data.where(held_out(F.col("patient_id"))))
    return scored.select(
        "patient_id", *RISK_FEATURES, "cardio",
        vector_to_array("probability")[1].alias("probability"),
    )


CLUSTER_READINGS = ["ap_hi", "ap_lo", "cholesterol", "gluc"]


def patient_vitals_clusters(tests: DataFrame, current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster patients by their mean readings and current attributes with k-means.

    Readings are first averaged per patient (one row per patient), then joined to the
    patient's current age and sex, scaled and clustered. Output: one row per patient
    with tests, ``cluster`` and the means the cluster was found from.
    """
    means = tests.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_tests"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in CLUSTER_READINGS],
    )
    attrs = current.select(F.col("id").alias("patient_id"), "age", "sex")
    profile = means.join(attrs, "patient_id", "left")
    features = CLUSTER_READINGS + ["age", "sex"]
    data = _model_inputs(profile, features)
    pipeline = Pipeline(stages=_feature_stages(features) + [
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ])
    data = data.persist()
    clustered = pipeline.fit(data).transform(data)
    return clustered.select(
        "patient_id", F.col("_cluster").cast("int").alias("cluster"), "n_tests",
        *[F.col(c).alias(f"mean_{c}") for c in CLUSTER_READINGS], "age", "sex",
    )
