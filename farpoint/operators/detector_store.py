"""Saving and loading trained detectors as folders of small Parquet tables.

A save writes a new version folder and, last, a table that marks it complete.
Readers take the newest complete version, so a save that fails half way leaves
the one before in use, and replacing a detector deletes nothing.  Saving to a
folder that exists is refused unless asked to overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farpoint.operators.scoring import CentreModel, Detector, Scaling, read_models
from farpoint.session import matching_paths, path_exists


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str, overwrite: bool = False) -> str:
    """Write the tables as a new version under ``path``; returns the version's folder."""
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"detector folder {path} exists; pass overwrite=True to replace it")
    started = [int(p.rstrip("/").rsplit("version=", 1)[1].split("-")[0]) for p in matching_paths(spark, f"{path}/version=*")]
    version = f"{path}/version={max(started, default=0) + 1:06d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{version}/{name}")
    spark.createDataFrame([(n,) for n in tables], "table string").coalesce(1).write.parquet(f"{version}/complete")
    return version


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions under ``path``, oldest first."""
    return sorted(p.removesuffix("/complete/_SUCCESS") for p in matching_paths(spark, f"{path}/version=*/complete/_SUCCESS"))


def newest_version(spark: SparkSession, path: str) -> str:
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"{path} holds no complete detector")
    return found[-1]


def detector_tables(spark: SparkSession, detector: Detector) -> dict[str, DataFrame]:
    """A detector over numeric columns as tables: centres, scaling deviations and thresholds."""
    centres = [
        (m.model_id, m.k, c, list(m.features), list(m.centre(c))) for m in detector.models for c in m.cluster_ids
    ]
    deviations = [
        (list(features), name, value)
        for features, values in detector.scaling.per_set.items()
        for name, value in values.items()
    ]
    return {
        "centres": spark.createDataFrame(
            centres, "model_id bigint, k int, cluster_id int, feature_names array<string>, center array<double>"
        ).coalesce(1),
        "scaling": spark.createDataFrame(deviations, "feature_set array<string>, feature string, deviation double").coalesce(1),
        "thresholds": detector.threshold_table(spark).coalesce(1),
    }


def save_detector(spark: SparkSession, detector: Detector, path: str, overwrite: bool = False) -> str:
    """Write a detector's models, scaling and thresholds under ``path``."""
    return save_tables(spark, detector_tables(spark, detector), path, overwrite)


def load_detector(spark: SparkSession, path: str, version: str | None = None) -> Detector:
    """Read a detector saved by ``save_detector``: the newest one, or that in a ``version`` folder."""
    folder = version or newest_version(spark, path)
    models: list[CentreModel] = read_models(spark.read.parquet(f"{folder}/centres"))
    per_set: dict[tuple[str, ...], dict[str, float | None]] = {}
    for row in spark.read.parquet(f"{folder}/scaling").collect():
        per_set.setdefault(tuple(row["feature_set"]), {})[row["feature"]] = row["deviation"]
    thresholds: dict[int, dict[int, float]] = {m.model_id: {} for m in models}
    sizes: dict[int, dict[int, int]] = {m.model_id: {} for m in models}
    for row in spark.read.parquet(f"{folder}/thresholds").collect():
        thresholds[row["model_id"]][row["cluster_id"]] = float(row["threshold"])
        sizes[row["model_id"]][row["cluster_id"]] = int(row["rows"])
    return Detector(models, Scaling(per_set), thresholds, sizes)
