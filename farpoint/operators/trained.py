"""The one-hot k-means detector: trained, saved and loaded as one bundle.

The bundle holds everything that flagging needs: vocabularies, scaling,
centres and thresholds.  A loaded detector never reads training data.

A category unseen in training sets no indicator, so its row lies at least as
far from the centres as the rest of it does.  Rows with a null input are not
scored.  A value that is not a number gives no distance and flags nothing,
unless its column had no usable deviation in training and so counts as 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from farpoint.operators.detector_store import newest_version, save_tables
from farpoint.operators.features import Encoding, fit_encoding, kept_rows
from farpoint.operators.kmeans import iteration_tasks
from farpoint.operators.scoring import CentreModel, Detector, OneHotBlock, Scaling, train_detector
from farpoint.operators.side_by_side import fit_side_by_side
from farpoint.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

MODEL_ID = 0


@dataclass(frozen=True)
class TrainedDetector:
    """A fitted encoding and the detector over its slots."""

    encoding: Encoding
    detector: Detector

    @property
    def model(self) -> CentreModel:
        return self.detector.models[0]

    def quality(self) -> tuple[int, int, float, float]:
        """Centres, training rows, mean over the centres of their mean distance, and the summed distance."""
        sizes, sums = self.detector.sizes[MODEL_ID], self.detector.sums[MODEL_ID]
        centres = len(self.model.centres)
        return centres, sum(sizes.values()), sum(sums[c] / sizes[c] for c in sizes) / centres, sum(sums.values())

    def flag(self, df: DataFrame, keep=()) -> DataFrame:
        """Score the complete rows: ``keep`` columns, prediction, dist, threshold and anomaly."""
        rows = self.encoding.indexed(kept_rows(df, self.encoding.input_columns()))
        return self.detector.flag(rows, keep).drop("model_id")

    def centres(self, spark: SparkSession) -> DataFrame:
        """``prediction`` and ``center``, a centre's slots in order, for each cluster."""
        rows = [(c, list(self.model.centre(c))) for c in self.model.cluster_ids]
        return spark.createDataFrame(rows, "prediction int, center array<double>")


@dataclass(frozen=True)
class TrainedSweep:
    """Detectors of several k over the same encoding; each model's id is its k."""

    encoding: Encoding
    detector: Detector

    def flag(self, df: DataFrame, keep=()) -> DataFrame:
        """Score the complete rows with every model in one scan."""
        rows = self.encoding.indexed(kept_rows(df, self.encoding.input_columns()))
        return self.detector.flag(rows, keep)

    def single(self, k: int) -> TrainedDetector:
        """The detector with the model fitted for ``k``."""
        all_k = self.detector
        (model,) = (replace(m, model_id=MODEL_ID) for m in all_k.models if m.model_id == k)
        per_cluster = ({MODEL_ID: values[k]} for values in (all_k.thresholds, all_k.sizes, all_k.sums))
        return TrainedDetector(self.encoding, Detector([model], all_k.scaling, *per_cluster))


def with_centres(encoding: Encoding, centres, blocks: tuple[OneHotBlock, ...]) -> CentreModel:
    """The model of an encoding's slots with the given centres."""
    points = tuple(tuple(map(float, c)) for c in centres)
    return CentreModel(MODEL_ID, len(points), encoding.numeric, tuple(range(len(points))), points, blocks)


def encoding_scaling(encoding: Encoding) -> Scaling:
    return Scaling({encoding.numeric: dict(zip(encoding.numeric, encoding.deviations))})


def train_sweep(
    spark: SparkSession, log: DataFrame, ks: Sequence[int], numeric=NUMERIC_COLUMNS, categorical=CATEGORICAL_COLUMNS,
    seed: int = 1, partitions: int | None = None,
) -> TrainedSweep:
    """Fit one encoding, centres for each of ``ks``, and all their thresholds in one scan, on the complete rows of a log.

    k-means reads its rows in every round.  ``partitions`` spreads them first,
    where the log's files are too few for the cluster's cores; a long log gives
    more partitions than that.
    """
    encoding = fit_encoding(log, numeric, categorical)
    rows = encoding.indexed(kept_rows(log, encoding.input_columns()))
    blocks, scaling = tuple(encoding.one_hot_blocks()), encoding_scaling(encoding)
    tasks = iteration_tasks(encoding.rows, partitions) if partitions else None
    centres = fit_side_by_side(rows, encoding, blocks, ks, seed, tasks)
    models = [replace(with_centres(encoding, found, blocks), model_id=k) for k, found in centres.items()]
    return TrainedSweep(encoding, train_detector(spark, models, rows, scaling))


def train(
    spark: SparkSession, log: DataFrame, numeric=NUMERIC_COLUMNS, categorical=CATEGORICAL_COLUMNS,
    k: int = 20, seed: int = 1, partitions: int | None = None,
) -> TrainedDetector:
    """The detector of a sweep over one ``k``."""
    return train_sweep(spark, log, [k], numeric, categorical, seed, partitions).single(k)


def save(spark: SparkSession, trained: TrainedDetector, path: str, overwrite: bool = False) -> str:
    """Write encoders, scaling, centres and thresholds together as a new version under ``path``."""
    encoding = trained.encoding
    numeric = [(i, c, s, encoding.rows) for i, (c, s) in enumerate(zip(encoding.numeric, encoding.deviations))]
    categorical = [(i, c, size) for i, (c, size) in enumerate(encoding.sizes.items())]
    tables = {
        "numeric": spark.createDataFrame(numeric, "position int, feature string, deviation double, rows bigint").coalesce(1),
        "categorical": spark.createDataFrame(categorical, "position int, feature string, size bigint").coalesce(1),
        "vocabulary": encoding.vocabulary,
        "centres": trained.centres(spark).coalesce(1),
        "thresholds": trained.detector.threshold_table(spark).coalesce(1),
    }
    return save_tables(spark, tables, path, overwrite)


def load(spark: SparkSession, path: str) -> TrainedDetector:
    """The newest detector saved under ``path``."""
    folder = newest_version(spark, path)
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    numeric = read("numeric").orderBy("position").collect()
    categorical = read("categorical").orderBy("position").collect()
    encoding = Encoding(
        tuple(r["feature"] for r in numeric), tuple(r["deviation"] for r in numeric),
        numeric[0]["rows"] if numeric else 0, {r["feature"]: r["size"] for r in categorical}, read("vocabulary"),
    )
    centres = [r["center"] for r in read("centres").orderBy("prediction").collect()]
    model, scaling = with_centres(encoding, centres, tuple(encoding.one_hot_blocks())), encoding_scaling(encoding)
    limits = read("thresholds").collect()
    thresholds = {MODEL_ID: {r["cluster_id"]: r["threshold"] for r in limits}}
    return TrainedDetector(encoding, Detector([model], scaling, thresholds, {MODEL_ID: {r["cluster_id"]: r["rows"] for r in limits}}))
