"""Distances, thresholds, scores and flags on small hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.functions.vectors import euclidean_distance
from farpoint.operators.scoring import (
    CentreModel,
    Scaling,
    read_models,
    score,
    train_detector,
)

CENTRES = ((0.0, 0.0), (10.0, 0.0), (100.0, 100.0))
FEATURES = ("a", "b")
# Training rows (id, a, b) and held-out rows with their expected cluster, distance and flag.
TRAIN = [(1, 3.0, 4.0), (2, 0.0, 1.0), (3, 0.0, 0.0), (4, 10.0, 4.0)]
HELD = [
    (5, -3.0, -4.0, 0, 5.0, 0),  # equal to its cluster's threshold: not flagged
    (6, 0.0, 6.0, 0, 6.0, 1),
    (7, 10.0, 3.0, 1, 3.0, 0),
    (8, 13.0, 4.0, 1, 5.0, 1),  # a single global threshold would miss it
    (9, 100.0, 100.0, 2, 0.0, 0),  # on an empty cluster's centre
    (10, 100.0, 101.0, 2, 1.0, 1),  # an empty cluster's threshold is 0
    (11, 5.0, 0.0, 0, 5.0, 0),  # equidistant from centres 0 and 1: the lowest id wins
]


def model():
    return CentreModel(7, 3, FEATURES, (0, 1, 2), CENTRES)


def unscaled():
    return Scaling({FEATURES: {"a": 1.0, "b": 1.0}})


def test_flags_follow_per_cluster_thresholds(spark):
    train = spark.createDataFrame(TRAIN, "id int, a double, b double")
    held = spark.createDataFrame([r[:3] for r in HELD], "id int, a double, b double")
    detector = train_detector(spark, [model()], train)
    detector.scaling = unscaled()
    scored_train = score(train, [model()], unscaled())
    rows = scored_train.groupBy("prediction").agg(F.max("dist").alias("t")).collect()
    thresholds = {r["prediction"]: r["t"] for r in rows}
    assert thresholds == {0: 5.0, 1: 4.0}
    flagged = score(held, [model()], unscaled(), ["id"], {7: thresholds}).collect()
    got = {r["id"]: (r["prediction"], round(r["dist"], 12), r["anomaly"]) for r in flagged}
    assert got == {h[0]: (h[3], h[4], h[5]) for h in HELD}


def test_training_rows_are_never_flagged(spark):
    train = spark.createDataFrame(TRAIN, "id int, a double, b double")
    detector = train_detector(spark, [model()], train)
    assert detector.flag(train).where("anomaly = 1").count() == 0


def test_scaling_divides_by_sample_deviation_and_zero_for_constant(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    held = spark.createDataFrame([(4.0, 999.0)], "a double, b double")
    centre = CentreModel(1, 1, FEATURES, (0,), ((0.0, 0.0),))
    detector = train_detector(spark, [centre], train)
    assert detector.scaling.deviations(FEATURES) == {"a": 1.0, "b": 0.0}
    (row,) = detector.flag(held).collect()
    assert row["dist"] == pytest.approx(4.0)  # (4 / 1, 999 -> 0)


def test_rows_missing_a_feature_are_not_scored(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, None, 1.0), (3, 1.0, 1.0)], "id int, a double, b double")
    assert [r["id"] for r in score(df, [model()], unscaled(), ["id"]).collect()] == [3]


def test_many_models_in_one_scan_match_one_at_a_time(spark):
    other = CentreModel(9, 2, ("b",), (0, 5), ((0.0,), (2.0,)))
    df = spark.createDataFrame(TRAIN + [(12, None, 3.0)], "id int, a double, b double")
    scaling = Scaling({FEATURES: {"a": 1.0, "b": 1.0}, ("b",): {"b": 1.0}})
    together = score(df, [model(), other], scaling, ["id"]).collect()
    apart = score(df, [model()], scaling, ["id"]).collect() + score(df, [other], scaling, ["id"]).collect()
    assert sorted(map(tuple, together)) == sorted(map(tuple, apart))
    assert {r["prediction"] for r in together if r["model_id"] == 9} <= {0, 5}


def test_small_models_are_searched_in_arrow_batches(spark, capsys):
    """As generated code they can outgrow what the JVM compiles, and are then many times slower."""
    train = spark.createDataFrame(TRAIN, "id int, a double, b double")
    score(train, [model()], unscaled()).explain()
    assert "ArrowEvalPython" in capsys.readouterr().out


def test_thresholds_do_not_depend_on_the_models_beside(spark):
    rng = np.random.default_rng(5)
    rows = [(i, *map(float, rng.normal(size=2) * 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    wide = CentreModel(8, 300, FEATURES, tuple(range(300)), tuple(map(tuple, rng.normal(size=(300, 2)).tolist())))
    alone, beside = train_detector(spark, [model()], df), train_detector(spark, [wide, model()], df)
    assert alone.thresholds[7] == beside.thresholds[7]
    assert alone.flag(df, ["id"]).where("anomaly = 1").count() == 0


def test_more_centres_than_one_search_block(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(120_000, 2)) * 100
    stored = spark.createDataFrame(
        [(1, 120_000, i, ["a", "b"], c) for i, c in enumerate(centres.tolist())],
        "model_id bigint, k int, cluster_id int, feature_names array<string>, center array<double>",
    )
    points = rng.normal(size=(40, 2)) * 100
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id int, a double, b double")
    found = score(df, read_models(stored), unscaled(), ["id"]).orderBy("id").collect()
    distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert [r["prediction"] for r in found] == distances.argmin(axis=1).tolist()
    assert [r["dist"] for r in found] == pytest.approx(np.sqrt(distances.min(axis=1)), rel=1e-12)


def test_a_value_that_is_no_number_flags_nothing(spark):
    df = spark.createDataFrame([(1, float("nan"), 1.0), (2, float("inf"), 1.0)], "id int, a double, b double")
    rows = {r["id"]: r for r in score(df, [model()], unscaled(), ["id"], {7: {0: 1.0}}).collect()}
    assert math.isnan(rows[1]["dist"]) and (rows[1]["prediction"], rows[1]["anomaly"]) == (0, 0)
    assert rows[2]["dist"] == math.inf and rows[2]["anomaly"] == 1


def test_euclidean_distance_laws(spark):
    df = spark.createDataFrame(
        [([0.0, 0.0], [3.0, 4.0]), ([1.5, -2.0], [1.5, -2.0])], "a array<double>, b array<double>"
    )
    rows = df.select(euclidean_distance("a", "b").alias("ab"), euclidean_distance("b", "a").alias("ba")).collect()
    assert [r["ab"] for r in rows] == [5.0, 0.0]
    assert all(r["ab"] == r["ba"] for r in rows)


def test_unequal_lengths_are_an_error(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="unequal length"):
        df.select(euclidean_distance("a", "b")).collect()


def test_model_table_is_checked(spark):
    bad = spark.createDataFrame(
        [(1, 2, 0, ["a", "b"], [0.0, 1.0]), (1, 2, 1, ["a", "b"], [0.0])],
        "model_id bigint, k int, cluster_id int, feature_names array<string>, center array<double>",
    )
    with pytest.raises(ValueError, match="values for 2 features"):
        read_models(bad)


def test_one_hot_blocks_score_like_dense_slots(spark):
    from farpoint.operators.scoring import OneHotBlock

    # Slots: one numeric, then a 3-value one-hot block read through "_idx".
    on = (2.0, 0.5, 1.5)
    centres = ((0.0, 2.0, 0.0, 0.0), (1.0, 0.0, 0.25, 1.0), (4.0, 0.5, 0.5, 0.5))
    block = OneHotBlock("_idx", on)
    features = ("x", "s1", "s2", "s3")
    sparse = CentreModel(3, 3, ("x",), (0, 1, 2), centres, (block,))
    dense = CentreModel(3, 3, features, (0, 1, 2), centres)
    rows = [(i, float(x), idx) for i, (x, idx) in enumerate([(0, 0), (1, 1), (4, 2), (2, None), (3, 2)])]
    df = spark.createDataFrame(rows, "rid int, x double, _idx int")
    dense_df = df.selectExpr(
        "rid", "x", *[f"CASE WHEN _idx = {j} THEN {on[j]}D ELSE 0.0D END AS s{j + 1}" for j in range(3)]
    )
    scaling = Scaling({features: {f: 1.0 for f in features}, ("x",): {"x": 1.0}})
    expected = {r["rid"]: (r["prediction"], r["dist"]) for r in score(dense_df, [dense], scaling, ["rid"]).collect()}
    got = {r["rid"]: (r["prediction"], r["dist"]) for r in score(df, [sparse], scaling, ["rid"]).collect()}
    assert got.keys() == expected.keys()
    for rid in got:
        assert got[rid][0] == expected[rid][0]
        assert got[rid][1] == pytest.approx(expected[rid][1], rel=1e-12, abs=1e-12)
