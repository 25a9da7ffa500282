"""Replaying daily detection: each day is scored with what the days before it taught.

A day's models keep their centres; scaling and thresholds come from a window of
calendar days before it.  A row therefore takes part once for each day whose
window it lies in, under that day's scaling, and once on its own day.  Rows
never move for this: windows are added up from one row of statistics per day
and feature.  The scaling of all days, one row for each, goes to the tasks,
which return the largest distances of their rows only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.nearest import numbers
from farpoint.operators.daily_statistics import day_statistics
from farpoint.operators.scoring import CentreModel, Scaling, complete, score
from farpoint.session import stored


def days_after(day: str, days: int) -> Column:
    """One row for each of the ``days`` days after a date."""
    return F.explode(F.array(*(F.date_add(day, i) for i in range(1, days + 1))))


def window_scaling(rows: DataFrame, features: Sequence[str], days: int) -> DataFrame:
    """``day``, ``train_rows`` and ``s0``, ``s1`` ...: each feature's sample deviation over the ``days`` days before.

    Only days that have rows, as have all days of their window.  A deviation
    that is 0 or not a finite number is null.
    """
    daily = stored(day_statistics(rows, F.col("day"), features), "daily-statistics")
    lies_in = daily.withColumn("_target", days_after("day", days))
    window = Window.partitionBy("_target", "feature")
    mean = F.sum(F.col("rows") * F.col("mean")).over(window) / F.sum("rows").over(window)
    shift = F.col("mean") - F.col("_mean")
    merged = lies_in.withColumn("_mean", mean).groupBy("_target", "feature").agg(
        F.count("*").alias("_days"),
        F.sum("rows").alias("train_rows"),
        F.sum(F.col("squares") + F.col("rows") * shift * shift).alias("_squares"),
        (F.min("least") < F.max("most")).alias("_varies"),
    )
    deviation = F.sqrt(F.col("_squares") / F.nullif(F.col("train_rows") - 1, F.lit(0)))
    usable = F.col("_varies") & (deviation > 0) & (deviation < float("inf"))
    by_feature = [F.max(F.when(usable & (F.col("feature") == f), deviation)).alias(f"s{i}") for i, f in enumerate(features)]
    whole = merged.where(F.col("_days") == days).groupBy(F.col("_target").alias("day")).agg(F.max("train_rows").alias("train_rows"), *by_feature)
    return whole.join(daily.select("day").distinct(), "day", "left_semi")


def farthest_of_windows(
    rows: DataFrame, features: Sequence[str], models: Sequence[CentreModel], scaling: DataFrame, days: int
) -> DataFrame:
    """``model_id``, ``day``, ``prediction`` and ``threshold``: the largest distance in each day's window, under its scaling."""
    table = scaling.select(F.unix_date("day").alias("day"), *(f"s{i}" for i in range(len(features)))).orderBy("day").toArrow()
    known = table["day"].to_numpy()
    # One row per feature; NaN where a deviation isn't usable.
    deviations = np.array([numbers(c.combine_chunks()) for c in table.columns[1:]]).reshape(len(features), len(known))
    searches = [(m.model_id, np.array(m.cluster_ids), m.search()) for m in models]

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day, values = batch.column(0).to_numpy(), [numbers(c) for c in batch.columns[1:]]
            for later in range(1, days + 1):
                place = np.searchsorted(known, day + later)
                inside = np.flatnonzero(np.append(known, -1)[place] == day + later)
                if not len(inside):
                    continue
                place = place[inside]
                slots = [np.where(np.isnan(s[place]), 0.0, x[inside] / s[place]) for x, s in zip(values, deviations, strict=True)]
                for model_id, ids, search in searches:
                    position, dist = search.nearest(slots)
                    group, member = np.unique(place * search.size + position, return_inverse=True)
                    largest = np.zeros(len(group))
                    np.maximum.at(largest, member, dist)
                    columns = [np.full(len(group), model_id), known[group // search.size], ids[group % search.size], largest]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["model_id", "day", "prediction", "threshold"])

    found = rows.select(F.unix_date("day"), *features).mapInArrow(farthest, "model_id long, day int, prediction long, threshold double")
    return found.groupBy("model_id", F.date_from_unix_date("day").alias("day"), F.col("prediction").cast("int").alias("prediction")).agg(
        F.max("threshold").alias("threshold")
    )


def backtest_models(rows: DataFrame, features: Sequence[str], models: Sequence[CentreModel], days: int) -> DataFrame:
    """Backtest models that share their features, over rows with a ``day`` and these features."""
    scaling = stored(window_scaling(rows, features, days), "window-scaling")
    unit = Scaling({tuple(features): dict.fromkeys(features, 1.0)})

    def scored(for_days: DataFrame) -> DataFrame:
        slots = [F.coalesce(F.col(f) / F.col(f"s{i}"), F.lit(0.0)).alias(f) for i, f in enumerate(features)]
        return score(for_days.join(scaling, "day").select("day", *slots), models, unit, ["day"])

    thresholds = stored(farthest_of_windows(rows, features, models, scaling, days), "window-thresholds")
    known = scored(rows).join(thresholds, ["model_id", "day", "prediction"], "left")
    above = (F.col("dist") > F.coalesce("threshold", F.lit(0.0))) & ~F.isnan("dist")
    counted = known.groupBy("model_id", "day").agg(F.count("*").alias("scored"), F.count_if(above).alias("flagged"))
    return counted.join(scaling.select("day", "train_rows"), "day").select("model_id", "day", "train_rows", "scored", "flagged")


def backtest(rows: DataFrame, time: str, models: Sequence[CentreModel], days: int) -> DataFrame:
    """For each model and day: training rows of its window, rows scored and rows flagged.

    A model ignores rows without one of its features.  Days with a gap in their
    window are left out.
    """
    by_features: dict[tuple[str, ...], list[CentreModel]] = defaultdict(list)
    for model in models:
        by_features[model.features].append(model)
    results = []
    for features, members in by_features.items():
        values = [F.col(f).cast("double").alias(f) for f in features]
        kept = rows.where(complete([time, *features])).select(F.to_date(time).alias("day"), *values)
        results.append(backtest_models(kept, features, members, days))
    return reduce(DataFrame.unionByName, results)
