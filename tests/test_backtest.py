"""Replayed daily detection, against the same steps day by day."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from farpoint.operators.backtest import backtest, farthest_of_windows
from farpoint.operators.scoring import CentreModel
from farpoint.plans.refresh import backtest_daily_detection


def day_by_day(rows, features, centres, days):
    """{day: (train_rows, scored, flagged)} of one model, one day after the other."""
    rows = rows.dropna(subset=["ts", *features])
    of_day = {day: part[list(features)].to_numpy(float) for day, part in rows.groupby(rows.ts.dt.date)}
    found = {}
    for day, own in of_day.items():
        window = [of_day.get(day - dt.timedelta(i)) for i in range(1, days + 1)]
        if any(part is None for part in window):
            continue
        window = np.concatenate(window)
        deviation = window.std(axis=0, ddof=1) if len(window) > 1 else np.zeros(len(features))
        deviation[window.min(axis=0) == window.max(axis=0)] = np.nan

        def nearest(values):
            slots = np.nan_to_num(values / deviation, nan=0.0)
            squares = ((slots[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
            return squares.argmin(axis=1), np.sqrt(squares.min(axis=1))

        thresholds = np.zeros(len(centres))
        np.maximum.at(thresholds, *nearest(window))
        cluster, dist = nearest(own)
        # Rows that equal the farthest one of the window lie at the threshold, not beyond it.
        found[day] = (len(window), len(own), int((dist > thresholds[cluster] * (1 + 1e-12)).sum()))
    return found


def figures(found, model_id):
    return {r["day"]: (r["train_rows"], r["scored"], r["flagged"]) for r in found if r["model_id"] == model_id}


def test_stored_models_equal_a_day_by_day_replay(spark, small):
    found = backtest_daily_detection(spark, small).collect()
    rows = pd.concat([pd.read_parquet(f"{small}/{t}.parquet") for t in ("conn_log", "conn_holdout")])
    models = pd.read_parquet(f"{small}/model_centers.parquet").drop_duplicates(["model_id", "cluster_id"])
    assert found and len({(r["model_id"], r["day"]) for r in found}) == len(found)
    for model_id, centres in models.sort_values("cluster_id").groupby("model_id"):
        expected = day_by_day(rows, list(centres.feature_names.iloc[0]), list(centres.center), 7)
        assert figures(found, model_id) == expected


@pytest.mark.parametrize("days", [1, 3])
def test_gaps_constants_and_nulls(spark, days):
    # Made-up days: the fifth is missing, ``same`` never varies, and some rows lack a value.
    rng = np.random.default_rng(days)
    start = dt.datetime(2024, 2, 26, 23, 59)
    rows = [
        (start + dt.timedelta(days=int(d)), float(x) if x > -2 else None, 0.1)
        for d, x in zip(rng.integers(0, 12, 300), rng.normal(size=300) * 3, strict=True) if d != 5
    ]
    rows += rows[:20] + [(None, 1.0, 0.1)]
    schema = "ts timestamp_ntz, x double, same double"
    model = CentreModel(7, 2, ("x", "same"), (0, 1), ((0.0, 0.0), (2.0, 0.0)))
    found = backtest(spark.createDataFrame(rows, schema), "ts", [model], days).collect()
    expected = day_by_day(pd.DataFrame(rows, columns=["ts", "x", "same"]), ["x", "same"], model.centres, days)
    assert expected and figures(found, 7) == expected


def test_windows_return_one_distance_per_cluster_not_one_per_row(spark):
    rows = [(dt.date(2024, 3, 1 + i % 3), float(i)) for i in range(600)]
    scaling = spark.createDataFrame([(dt.date(2024, 3, 3), 2.0), (dt.date(2024, 3, 4), None)], "day date, s0 double")
    model = CentreModel(4, 2, ("x",), (0, 5), ((0.0,), (200.0,)))
    found = farthest_of_windows(spark.createDataFrame(rows, "day date, x double").coalesce(1), ["x"], [model], scaling, 2)
    # The third's window holds values up to 598; those up to 199 are nearest to 0. A feature without a deviation counts as 0.
    expected = {(4, dt.date(2024, 3, 3), 0): 99.5, (4, dt.date(2024, 3, 3), 5): 99.5, (4, dt.date(2024, 3, 4), 0): 0.0}
    assert {tuple(r)[:3]: r["threshold"] for r in found.collect()} == expected
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
