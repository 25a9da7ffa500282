"""Keeping stored models current from the connections of the last days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.backtest import backtest
from farpoint.operators.daily_statistics import scaling_by_day, update_days
from farpoint.operators.detector_store import save_detector
from farpoint.operators.kmeans import lloyd, slot_table
from farpoint.operators.scoring import CentreModel, Detector, complete, fit_scaling, read_models, scaled_features, train_detector
from farpoint.schema import NUMERIC_COLUMNS
from farpoint.session import work_folder
from farpoint.sources.files import read_day_folders, write_day_folders
from farpoint.sources.tables import read_table


def refresh_models(spark: SparkSession, models: Sequence[CentreModel], rows: DataFrame, rounds: int = 3) -> Detector:
    """New scaling, centres and thresholds for each model, starting from the centres it has.

    Models over the same features move together, in one scan per round.
    """
    scaling = fit_scaling(rows, models)
    by_features: dict[tuple[str, ...], list[CentreModel]] = defaultdict(list)
    for model in models:
        by_features[model.features].append(model)
    refreshed = []
    for features, members in by_features.items():
        slots = slot_table(rows.where(complete(features)), scaled_features(members[0], scaling)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fits = lloyd(slots, {m.model_id: list(m.centres) for m in members}, rounds)
        finally:
            slots.unpersist()
        refreshed += [replace(m, centres=tuple(fits[m.model_id].centres)) for m in members]
    return train_detector(spark, sorted(refreshed, key=lambda m: m.model_id), rows, scaling)


def refresh_models_from_day_folders(
    spark: SparkSession,
    folder: str,
    base_date: dt.date = dt.date(2024, 3, 29),
    days: int = 7,
    lenient: bool = False,
    log_folder: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Refresh every stored model from the folders of the days before ``base_date``, and save each.

    The connection log is read from ``log_folder``, one ``yyyy/MM/dd`` folder
    for each day of its events; by default the stored log is laid out like that
    first.  Only the window's folders are listed and read.  A missing one is an
    error unless ``lenient``.  Every model has a folder of its own under
    ``out`` and keeps its older versions there.
    """
    if log_folder is None:
        log_folder = work_folder(spark, "daily-log")
        write_day_folders(read_table(spark, folder, "conn_log"), log_folder, F.to_date("ts"))
    out = out or work_folder(spark, "refreshed-models")
    models = read_models(read_table(spark, folder, "model_centers"))
    detector = refresh_models(spark, models, read_day_folders(spark, log_folder, base_date, days, lenient=lenient))
    for model in detector.models:
        own = Detector([model], detector.scaling, detector.thresholds, detector.sizes)
        save_detector(spark, own, f"{out}/model={model.model_id}", overwrite=True)
    centres = [(m.model_id, c, list(m.centre(c))) for m in detector.models for c in m.cluster_ids]
    table = spark.createDataFrame(centres, "model_id bigint, cluster_id int, center array<double>")
    return detector.threshold_table(spark).join(table, ["model_id", "cluster_id"])


def update_scaling_by_day(
    spark: SparkSession, folder: str, days: Sequence[dt.date] | None = None, out: str | None = None
) -> DataFrame:
    """Training scaling as of every day on which connections arrived.

    Only the rows that arrived on ``days`` are read (by default all of them);
    their statistics are stored under ``out`` and added to those stored before.
    """
    out = out or work_folder(spark, "daily-statistics")
    update_days(read_table(spark, folder, "conn_log"), "received_at", NUMERIC_COLUMNS, out, days)
    return scaling_by_day(spark, out)


def backtest_daily_detection(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """What every stored model would have flagged each day, with scaling and thresholds from the ``days`` days before.

    All stored connections take part, on the day of their event.
    """
    models = read_models(read_table(spark, folder, "model_centers"))
    features = sorted({f for m in models for f in m.features})
    log, later = (read_table(spark, folder, t).select("ts", *features) for t in ("conn_log", "conn_holdout"))
    return backtest(log.unionByName(later), "ts", models, days)
