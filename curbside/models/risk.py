"""Failure risk per pickup point, hour and weekday: a weighted logistic regression.

Training rows are the cells (pickup_point, req_hour, req_weekday, label) with
their request counts as weights, at most 2 x 24 x 7 x 2 rows however long the
log. Features are indicators of pickup point x hour and of weekday; without
regularisation the fit reproduces the failure share of every pickup-hour
cell on average, and the weekday terms shift it within the week.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.labels import COMPLETED

CELL_KEYS = ("pickup_point", "req_hour", "req_weekday")


def training_cells(clean: DataFrame) -> DataFrame:
    """Requests per cell and label (1 unless the trip was completed), complete rows only."""
    rows = clean.where(
        F.col("pickup_point").isNotNull()
        & F.col("req_hour").isNotNull()
        & F.col("req_weekday").isNotNull()
        & F.col("status").isNotNull()
    )
    label = F.when(F.col("status") == F.lit(COMPLETED), 0.0).otherwise(1.0)
    return rows.groupBy(*CELL_KEYS, label.alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def with_features(cells: DataFrame) -> DataFrame:
    return cells.withColumn("pickup_hour", F.concat_ws("|", "pickup_point", "req_hour"))


def risk_pipeline(max_iter: int = 200) -> Pipeline:
    stages = [
        StringIndexer(inputCols=["pickup_hour", "req_weekday"], outputCols=["pickup_hour_ix", "weekday_ix"]),
        OneHotEncoder(inputCols=["pickup_hour_ix", "weekday_ix"], outputCols=["pickup_hour_vec", "weekday_vec"]),
        VectorAssembler(inputCols=["pickup_hour_vec", "weekday_vec"], outputCol="features"),
        LogisticRegression(weightCol="weight", labelCol="label", regParam=0.0, maxIter=max_iter, tol=1e-10),
    ]
    return Pipeline(stages=stages)


def train(cells: DataFrame) -> PipelineModel:
    """Fit the model on the weighted cells of ``training_cells``."""
    return risk_pipeline().fit(with_features(cells))


def score(model: PipelineModel, cells: DataFrame) -> DataFrame:
    """Every cell that occurs among the training rows with its requests and failure probability."""
    per_cell = cells.groupBy(*CELL_KEYS).agg(F.sum("weight").cast("bigint").alias("requests"))
    scored = model.transform(with_features(per_cell))
    return scored.select(
        *CELL_KEYS,
        "requests",
        vector_to_array("probability")[1].alias("failure_probability"),
    )
