"""The MLlib form of the one-hot detector: indexers, encoders, assembler, scaler, k-means.

Fitted models persist with MLlib's own writers, so a saved pipeline carries
its vocabularies, scaling statistics and centres.  Indexers order values by
descending frequency with alphabetical ties and encoders keep every slot,
matching the column-expression encoding in ``farpoint.operators.features``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, RECORD_FIELDS


def preprocessing_stages(
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
    handle_invalid: str = "error",
) -> list:
    """Stages turning record columns into a scaled ``features`` vector.

    ``handle_invalid`` applies to the indexers: ``error`` (the default) fails
    on a value unseen in training, ``keep`` gives it one extra slot that is
    constant in training and so scales to 0, ``skip`` drops the row.
    """
    categorical = list(categorical)
    indexer = StringIndexer(
        inputCols=categorical,
        outputCols=[f"{c}_index" for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        dropLast=False,
    )
    assembler = VectorAssembler(
        inputCols=list(numeric) + [f"{c}_vec" for c in categorical], outputCol="featuresVector"
    )
    scaler = StandardScaler(
        inputCol="featuresVector", outputCol="features", withStd=True, withMean=False
    )
    return [indexer, encoder, assembler, scaler]


def without_undefined(train: DataFrame) -> DataFrame:
    """Training rows with 0 in every numeric column that holds NaN or an infinity.

    Such a column has no deviation to scale by, so its slot is 0 throughout,
    as in ``farpoint.operators.features``.  A pipeline fitted on these rows
    sees a constant column and scales it to 0 in later rows as well.
    """
    doubles = [name for name, kind in RECORD_FIELDS if kind == "double" and name in train.columns]
    # NaN is the largest value in Spark's order.
    largest = train.agg(*(F.max(F.abs(name)).alias(name) for name in doubles)).first()
    undefined = [name for name in doubles if not math.isfinite(largest[name] or 0.0)]
    return train.withColumns({name: F.lit(0.0) for name in undefined}) if undefined else train


def fit_preprocessing(train: DataFrame, **options) -> PipelineModel:
    """Fit the preprocessing stages on training rows that have every input."""
    return Pipeline(stages=preprocessing_stages(**options)).fit(train)


def kmeans_stage(k: int, seed: int = 1) -> KMeans:
    """Euclidean k-means with MLlib's defaults (k-means|| start, 20 iterations)."""
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="prediction")


def kmeans_model(spark: SparkSession, centres: Sequence[Sequence[float]], k: int, seed: int = 1) -> KMeansModel:
    """The model of ``kmeans_stage`` with centres that were fitted elsewhere.

    A start that draws as many points as there are, with no round after it,
    returns the points themselves.
    """
    stage = kmeans_stage(k, seed)
    points = spark.createDataFrame([(Vectors.dense(c),) for c in centres], ["features"])
    model = stage.copy({stage.initMode: "random", stage.maxIter: 0}).fit(points)
    return model.copy({stage.initMode: stage.getInitMode(), stage.maxIter: stage.getMaxIter()})
