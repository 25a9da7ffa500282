"""Refreshing models from day folders, against a replay in numpy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from farpoint.operators.detector_store import load_detector, versions
from farpoint.plans.refresh import refresh_models_from_day_folders
from farpoint.sources.files import read_day_folders, write_day_folders, write_table

BASE = dt.date(2024, 3, 29)


def replay(folder, days, rounds=3):
    """(model_id, cluster_id) -> (rows, threshold, centre)."""
    log = pd.read_parquet(f"{folder}/conn_log.parquet")
    age = (pd.Timestamp(BASE) - log.ts.dt.normalize()).dt.days
    log, out = log[(age >= 1) & (age <= days)], {}
    centers = pd.read_parquet(f"{folder}/model_centers.parquet").drop_duplicates(["model_id", "cluster_id"])
    for model, rows in centers.sort_values("cluster_id").groupby("model_id"):
        raw = log[list(rows.feature_names.iloc[0])].dropna().to_numpy(dtype=float)
        s = raw.std(axis=0, ddof=1)
        x = np.where(s > 0, raw / np.where(s > 0, s, 1), 0)
        centres = np.array(rows.center.to_list())
        for r in range(rounds + 1):
            d = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
            near = d.argmin(axis=1)
            if r < rounds:
                centres = np.array([x[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))])
        for i, cluster in enumerate(rows.cluster_id):
            own = d[near == i, i]
            out[model, cluster] = len(own), np.sqrt(own.max()) if len(own) else 0.0, centres[i]
    return out


def test_refreshed_models_match_a_replay(spark, small, scratch):
    found = {(r["model_id"], r["cluster_id"]): r for r in refresh_models_from_day_folders(spark, small, BASE, 7, out=scratch).collect()}
    expected = replay(small, 7)
    assert found.keys() == expected.keys()
    for key, (rows, threshold, centre) in expected.items():
        assert (found[key]["rows"], found[key]["threshold"]) == (rows, pytest.approx(threshold, rel=1e-9))
        assert found[key]["center"] == pytest.approx(centre, rel=1e-9, abs=1e-12)
    model = min(m for m, _ in expected)
    refresh_models_from_day_folders(spark, small, BASE, 3, out=scratch)
    older, newer = versions(spark, f"{scratch}/model={model}")
    first, second = (load_detector(spark, f"{scratch}/model={model}", v) for v in (older, newer))
    assert first.thresholds[model][0] == found[model, 0]["threshold"] != second.thresholds[model][0]


def test_only_the_folders_of_the_window_are_read(spark, small, scratch):
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{small}/conn_log.parquet").where("ts < '2024-03-27' OR ts >= '2024-03-28'")
    write_day_folders(log, scratch, F.to_date("ts"))
    window = read_day_folders(spark, scratch, BASE, 1)
    assert {f.split(scratch)[1][:11] for f in window.inputFiles()} == {"/2024/03/28"}
    assert window.count() == log.where("to_date(ts) = '2024-03-28'").count() and window.columns == log.columns
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_models_from_day_folders(spark, small, BASE, 3, log_folder=scratch)
    assert refresh_models_from_day_folders(spark, small, BASE, 3, lenient=True, log_folder=scratch).count() > 0


def test_overwrite_needs_no_existing_data(spark, tmp_path):
    rows = spark.range(3)
    write_table(rows, f"{tmp_path}/new", mode="overwrite")
    assert spark.read.parquet(f"{tmp_path}/new").count() == 3
    with pytest.raises(PermissionError):
        write_table(rows, f"{tmp_path}/new", mode="overwrite")
