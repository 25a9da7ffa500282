"""Silhouettes of rows under stored models, without comparing rows with each other.

A row's mean squared distance to a cluster's rows is its squared distance to
their mean plus their mean squared distance to it.  So one grouped aggregate
and one search over cluster means replace all pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.nearest import CentreSearch, numbers
from farpoint.operators.scoring import CentreModel, Scaling, scaled_values, score


class Separation:
    """The clusters of one model that have rows, ready to judge rows by."""

    def __init__(self, model: CentreModel, deviations: dict[str, float | None], clusters: list[dict]):
        self.features = [(f, deviations.get(f)) for f in model.features]
        self.sizes = np.array([c["rows"] for c in clusters], dtype=np.float64)
        self.position = np.full(max(model.cluster_ids) + 1, -1, dtype=np.int64)
        self.position[[c["prediction"] for c in clusters]] = np.arange(len(clusters))
        means = np.empty((len(clusters), len(self.features) + 1))
        means[:, -1] = 0.0
        for j, (feature, deviation) in enumerate(self.features):
            means[:, j] = scaled_values(np.array([c[f"mean_{feature}"] for c in clusters]), deviation)
            # Scaled twice, as a variance.
            spread = scaled_values(np.array([c[f"var_{feature}"] for c in clusters]), deviation)
            means[:, -1] += scaled_values(spread, deviation)
        # One more slot, which is 0 in every row, adds a cluster's spread to its squared distances.
        means[:, -1] = np.sqrt(means[:, -1])
        self.search = CentreSearch(means, means.shape[1])

    def silhouettes(self, clusters: np.ndarray, values: Sequence[np.ndarray]) -> np.ndarray:
        own = self.position[clusters]
        slots = [scaled_values(x, deviation) for x, (_, deviation) in zip(values, self.features, strict=True)]
        inside, outside = self.search.own_and_other([*slots, np.zeros(len(own))], own)
        size = self.sizes[own]
        inside = inside * size / np.maximum(size - 1, 1)
        larger = np.maximum(inside, outside)
        judged = (size > 1) & np.isfinite(outside) & (larger > 0)
        return np.where(judged, (outside - inside) / np.where(judged, larger, 1), 0.0)


def row_silhouettes(rows: DataFrame, models: Sequence[CentreModel], scaling: Scaling) -> DataFrame:
    """``model_id``, ``prediction`` and ``silhouette`` of every row and model that can score it."""
    features = list(dict.fromkeys(f for m in models for f in m.features))
    scored = score(rows, models, scaling, features)
    measures = [m(F.col(f).cast("double")).alias(f"{n}_{f}") for f in features for n, m in (("mean", F.avg), ("var", F.var_pop))]
    clusters: dict[int, list[dict]] = {m.model_id: [] for m in models}
    for cluster in scored.groupBy("model_id", "prediction").agg(F.count(F.lit(1)).alias("rows"), *measures).toArrow().to_pylist():
        clusters[cluster["model_id"]].append(cluster)
    judges = {m.model_id: Separation(m, scaling.deviations(m.features), clusters[m.model_id]) for m in models if clusters[m.model_id]}

    def judge(model_ids: pa.Array, predictions: pa.Array, *columns: pa.Array) -> pa.Array:
        ids, near = model_ids.to_numpy(), predictions.to_numpy()
        values, out = dict(zip(features, map(numbers, columns), strict=True)), np.zeros(len(ids))
        for model_id in np.unique(ids):
            own, judged = ids == model_id, judges[int(model_id)]
            out[own] = judged.silhouettes(near[own], [values[f][own] for f, _ in judged.features])
        return pa.array(out)

    inputs = [F.col(f).cast("double") for f in features]
    return scored.select("model_id", "prediction", F.arrow_udf(judge, "double")("model_id", "prediction", *inputs).alias("silhouette"))
