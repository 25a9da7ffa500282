"""Scoring rows against stored k-means models.

A stored model is a set of centres over a list of numeric feature columns,
in scaled units: slot j of a row is its column ``features[j]`` divided by that
column's sample standard deviation over the training rows that have no null
in any of the model's features (0 when the deviation is 0 or undefined).

Models are read once and travel to the tasks with the search (see
``farpoint.functions.nearest``); a model has to fit in a worker's memory.
Every model then scores a table in one scan, without joins; a row yields one
output row per model whose features it has in full.  Thresholds and other
per-cluster statistics are grouped aggregates that combine per task, so a hot
cluster costs one partial aggregate per task rather than a skewed shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.nearest import CentreSearch, category_indexes, numbers
from farpoint.functions.vectors import scaled


@dataclass(frozen=True)
class OneHotBlock:
    """A run of one-hot slots that a row's category index selects.

    ``on_values`` holds the scaled value that each slot takes when its category
    is the row's, and ``index_column`` the row's 0-based category index (null
    for a value outside the vocabulary, whose block is all zeros).
    """

    index_column: str
    on_values: tuple[float, ...]


@dataclass(frozen=True)
class CentreModel:
    """One stored k-means model: its features and centres, by cluster id.

    A centre lists its values for ``features``, then those of each one-hot
    block.
    """

    model_id: int
    k: int
    features: tuple[str, ...]
    cluster_ids: tuple[int, ...]
    centres: tuple[tuple[float, ...], ...]
    blocks: tuple[OneHotBlock, ...] = ()

    def centre(self, cluster_id: int) -> tuple[float, ...]:
        return self.centres[self.cluster_ids.index(cluster_id)]

    def search(self) -> CentreSearch:
        width = len(self.features) + sum(len(b.on_values) for b in self.blocks)
        centres = np.array(self.centres, dtype=np.float64).reshape(-1, width)
        return CentreSearch(centres, len(self.features), [np.array(b.on_values) for b in self.blocks])


@dataclass(frozen=True)
class Scaling:
    """Sample standard deviations of features over a training table.

    Deviations are kept per feature list, since each list is fitted on the
    rows that have no null in that list.
    """

    per_set: dict[tuple[str, ...], dict[str, float | None]]

    def deviations(self, features: Sequence[str]) -> dict[str, float | None]:
        return self.per_set[tuple(features)]


def read_models(model_centers: DataFrame) -> list[CentreModel]:
    """Read a table of stored centres into models.

    The table has one row per model and centre: ``model_id``, ``k``,
    ``cluster_id``, ``feature_names`` and ``center``.  Repeated rows of one
    (model_id, cluster_id) are copies and count once.  A centre whose length
    differs from its feature list is an error, never truncated.
    """
    gathered = model_centers.select("model_id", "k", "cluster_id", "feature_names", "center").toArrow().to_pylist()
    rows = list({(r["model_id"], r["cluster_id"]): r for r in gathered}.values())
    grouped: dict[int, list] = {}
    for row in rows:
        grouped.setdefault(int(row["model_id"]), []).append(row)
    models = []
    for model_id in sorted(grouped):
        members = sorted(grouped[model_id], key=lambda r: r["cluster_id"])
        features = tuple(members[0]["feature_names"])
        for member in members:
            if tuple(member["feature_names"]) != features:
                raise ValueError(f"model {model_id} lists different features per centre")
            if len(member["center"]) != len(features):
                raise ValueError(
                    f"model {model_id} centre {member['cluster_id']} has "
                    f"{len(member['center'])} values for {len(features)} features"
                )
        models.append(
            CentreModel(
                model_id=model_id,
                k=min(int(m["k"]) for m in members),
                features=features,
                cluster_ids=tuple(int(m["cluster_id"]) for m in members),
                centres=tuple(tuple(float(v) for v in m["center"]) for m in members),
            )
        )
    return models


def complete(features: Iterable[str]) -> Column:
    """True when none of the given columns is null."""
    condition = F.lit(True)
    for name in features:
        condition = condition & F.col(name).isNotNull()
    return condition


def fit_scaling(train: DataFrame, models: Sequence[CentreModel]) -> Scaling:
    """Sample standard deviation of each model feature over the training rows.

    Each distinct feature list gets its own statistics, over the rows with no
    null in that list.  All lists are computed in one aggregate pass.
    """
    return fit_feature_sets(train, sorted({m.features for m in models}))


def fit_feature_sets(train: DataFrame, feature_sets: Sequence[Sequence[str]]) -> Scaling:
    """Deviations of several feature lists in one aggregate pass."""
    aggregates = []
    names = []
    for set_no, features in enumerate(feature_sets):
        keep = complete(features)
        for j, name in enumerate(features):
            alias = f"s{set_no}_{j}"
            aggregates.append(F.stddev_samp(F.when(keep, F.col(name).cast("double"))).alias(alias))
            names.append((tuple(features), name, alias))
    per_set: dict[tuple[str, ...], dict[str, float | None]] = {tuple(f): {} for f in feature_sets}
    if aggregates:
        row = train.agg(*aggregates).first()
        for features, name, alias in names:
            value = row[alias]
            per_set[features][name] = None if value is None else float(value)
    return Scaling(per_set)


def scaled_features(model: CentreModel, scaling: Scaling) -> list[Column]:
    """Scaled feature slots of a model, as columns."""
    deviations = scaling.deviations(model.features)
    return [scaled(F.col(f), deviations.get(f)) for f in model.features]


def score(
    df: DataFrame,
    models: Sequence[CentreModel],
    scaling: Scaling,
    keep: Sequence[str] = (),
    thresholds: dict[int, dict[int, float]] | None = None,
) -> DataFrame:
    """Score a table against every model in one scan.

    Returns ``keep`` columns plus ``model_id``, ``prediction`` and ``dist``:
    one row per input row and model whose features are all present.  With
    ``thresholds`` (per model, per cluster) it adds ``threshold`` and
    ``anomaly``, 1 when dist is strictly greater than the threshold.  A dist
    that is not a number is no anomaly.

    Centres are searched in Arrow batches, whatever their number: as generated
    code even a few small models grow past what the JVM compiles.  Only feature
    columns go to Python.  The results leave through a generator, so a later
    filter on them stays above it and no distance is computed twice.
    """
    if not models:
        raise ValueError("no models to score against")
    dense = list(dict.fromkeys(f for m in models for f in m.features))
    indexes = list(dict.fromkeys(b.index_column for m in models for b in m.blocks))
    fields = "model_id: bigint, prediction: int, dist: double"
    if thresholds is not None:
        fields += ", threshold: double, anomaly: int"
    complete_for_one = F.lit(False)
    for features in {m.features for m in models}:
        complete_for_one = complete_for_one | complete(features)
    rows = df.where(complete_for_one)
    scorer = F.arrow_udf(_scorer(models, scaling, thresholds, dense, indexes), f"array<struct<{fields}>>")
    inputs = [F.col(f).cast("double") for f in dense] + [F.col(i) for i in indexes]
    return rows.select(*keep, F.explode(scorer(*inputs)).alias("_scored")).select(*keep, "_scored.*")


def _scorer(models, scaling, thresholds, dense: list[str], indexes: list[str]):
    """A function from feature columns to each row's list of results, one per model that can score it."""
    plans = []
    for model in models:
        deviations = scaling.deviations(model.features)
        limits = (thresholds or {}).get(model.model_id, {})
        plans.append((
            model.model_id,
            np.array(model.cluster_ids, dtype=np.int32),
            np.array([limits.get(c, 0.0) for c in model.cluster_ids], dtype=np.float64),
            model.search(),
            [(dense.index(f), deviations.get(f)) for f in model.features],
            [len(dense) + indexes.index(b.index_column) for b in model.blocks],
        ))

    def results(*columns: pa.Array) -> pa.Array:
        rows = len(columns[0])
        raw = [numbers(c) for c in columns[: len(dense)]]
        present = [c.is_valid().to_numpy(zero_copy_only=False) for c in columns[: len(dense)]]
        scored = np.zeros((rows, len(plans)), dtype=bool)
        cluster, dist, limit = (np.zeros((rows, len(plans)), dtype=kind) for kind in (np.int32, np.float64, np.float64))
        for i, (_, ids, limits, search, features, blocks) in enumerate(plans):
            complete_rows = np.logical_and.reduce([np.ones(rows, dtype=bool), *(present[j] for j, _ in features)])
            values = [scaled_values(raw[j], deviation) for j, deviation in features]
            position, dist[:, i] = search.nearest(values, [category_indexes(columns[b]) for b in blocks])
            scored[:, i], cluster[:, i], limit[:, i] = complete_rows, ids[position], limits[position]
        model_ids = np.tile(np.array([p[0] for p in plans], dtype=np.int64), (rows, 1))
        out = {"model_id": model_ids[scored], "prediction": cluster[scored], "dist": dist[scored]}
        if thresholds is not None:
            out |= {"threshold": limit[scored], "anomaly": (dist[scored] > limit[scored]).astype(np.int32)}
        ends = np.concatenate(([0], np.cumsum(scored.sum(axis=1)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(v) for v in out.values()], list(out)))

    return results


def scaled_values(values: np.ndarray, deviation: float | None) -> np.ndarray:
    """Values divided by their deviation; 0 when that is 0 or undefined."""
    return values / deviation if deviation and math.isfinite(deviation) else np.zeros(len(values))


def cluster_catalog(spark: SparkSession, models: Sequence[CentreModel]) -> DataFrame:
    """Every (model_id, cluster_id) of the models, empty clusters included."""
    schema = T.StructType(
        [
            T.StructField("model_id", T.LongType(), False),
            T.StructField("cluster_id", T.IntegerType(), False),
        ]
    )
    rows = [(m.model_id, c) for m in models for c in m.cluster_ids]
    return spark.createDataFrame(rows, schema)


@dataclass
class Detector:
    """Models with their training scaling and per-cluster thresholds.

    Everything here is model-sized: thresholds are gathered from one grouped
    aggregate and compiled into the scoring expressions, so flagging a table
    is a single scan with no join.
    """

    models: list[CentreModel]
    scaling: Scaling
    thresholds: dict[int, dict[int, float]]
    sizes: dict[int, dict[int, int]]
    # Summed training distances; a detector that was loaded has none.
    sums: dict[int, dict[int, float]] = field(default_factory=dict)

    def flag(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score a table; adds model_id, prediction, dist, threshold, anomaly."""
        return score(df, self.models, self.scaling, keep, self.thresholds)

    def threshold_table(self, spark: SparkSession) -> DataFrame:
        """One row per (model_id, cluster_id): rows and threshold."""
        schema = "model_id bigint, cluster_id int, rows bigint, threshold double"
        rows = [
            (m.model_id, c, self.sizes[m.model_id].get(c, 0), self.thresholds[m.model_id].get(c, 0.0))
            for m in self.models
            for c in m.cluster_ids
        ]
        return spark.createDataFrame(rows, schema)


def train_detector(
    spark: SparkSession, models: Sequence[CentreModel], train: DataFrame, scaling: Scaling | None = None
) -> Detector:
    """Fit per-cluster thresholds of models on a training table, and their scaling unless it is given.

    Two passes over the training table: one aggregate for the deviations and
    one grouped aggregate (partial per task) for the thresholds.
    """
    models = list(models)
    scaling = scaling or fit_scaling(train, models)
    grouped = (
        score(train, models, scaling)
        .groupBy("model_id", "prediction")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("dist").alias("threshold"), F.sum("dist").alias("sum"))
        .collect()
    )
    thresholds: dict[int, dict[int, float]] = {m.model_id: {} for m in models}
    sizes: dict[int, dict[int, int]] = {m.model_id: {} for m in models}
    sums: dict[int, dict[int, float]] = {m.model_id: {} for m in models}
    for row in grouped:
        thresholds[row["model_id"]][row["prediction"]] = float(row["threshold"])
        sizes[row["model_id"]][row["prediction"]] = int(row["rows"])
        sums[row["model_id"]][row["prediction"]] = float(row["sum"])
    return Detector(models, scaling, thresholds, sizes, sums)
