"""Property checks: the one-scan scorer against numpy brute force on random models and rows."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farpoint.operators.scoring import CentreModel, Scaling, score

small_values = st.integers(min_value=-3, max_value=3).map(float)


@st.composite
def models_and_rows(draw):
    width = draw(st.integers(min_value=1, max_value=3))
    k = draw(st.integers(min_value=1, max_value=4))
    centres = [tuple(draw(small_values) for _ in range(width)) for _ in range(k)]
    ids = sorted(draw(st.sets(st.integers(min_value=0, max_value=50), min_size=k, max_size=k)))
    rows = draw(
        st.lists(
            st.tuples(*[st.one_of(st.none(), small_values) for _ in range(width)]), min_size=1, max_size=12
        )
    )
    rows = rows + rows[:2]  # repeated rows
    return width, CentreModel(1, k, tuple(f"f{j}" for j in range(width)), tuple(ids), tuple(centres)), rows


def brute_force(model, row):
    if any(v is None for v in row):
        return None
    d = [sum((x - c) ** 2 for x, c in zip(row, centre)) for centre in model.centres]
    best = min(range(len(d)), key=lambda i: (d[i], i))
    return model.cluster_ids[best], math.sqrt(d[best])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=models_and_rows())
def test_scoring_matches_brute_force(spark, case):
    width, model, rows = case
    schema = ", ".join(f"f{j} double" for j in range(width))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"rid int, {schema}")
    scaling = Scaling({model.features: {f: 1.0 for f in model.features}})
    got = {r["rid"]: (r["prediction"], r["dist"]) for r in score(df, [model], scaling, ["rid"]).collect()}
    expected = {i: brute_force(model, r) for i, r in enumerate(rows)}
    assert set(got) == {i for i, e in expected.items() if e is not None}
    for rid, (prediction, dist) in got.items():
        assert prediction == expected[rid][0]
        assert dist == pytest.approx(expected[rid][1], rel=1e-12, abs=1e-12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    a=st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=6),
    b=st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=6),
)
def test_euclidean_distance_is_symmetric_and_zero_on_itself(spark, a, b):
    from farpoint.functions.vectors import euclidean_distance

    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    df = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
    row = df.select(
        euclidean_distance("a", "b").alias("ab"), euclidean_distance("b", "a").alias("ba"),
        euclidean_distance("a", "a").alias("aa"),
    ).first()
    assert row["ab"] == row["ba"] and row["aa"] == 0.0
    assert row["ab"] == pytest.approx(float(np.linalg.norm(np.array(a) - np.array(b))), rel=1e-9, abs=1e-9)


def test_approximate_quantiles_fall_within_their_rank_error(spark, medium):
    from farpoint.plans import saved_models

    dists = {}
    for r in saved_models.distance_to_centroid(spark, medium).collect():
        dists.setdefault((r["model_id"], r["prediction"]), []).append(r["dist"])
    rows = saved_models.approx_distance_quantiles(spark, medium).collect()
    assert {(r["model_id"], r["cluster_id"]) for r in rows} == set(dists)
    for r in rows:
        values = sorted(dists[(r["model_id"], r["cluster_id"])])
        n = len(values)
        assert r["rows"] == n
        low = sum(v < r["value"] for v in values)
        high = sum(v <= r["value"] for v in values)
        target = r["q"] * n
        assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_deviation_profile_matches_numpy(spark, medium):
    import pandas as pd

    from farpoint.plans import features
    from farpoint.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

    log = pd.read_parquet(f"{medium}/conn_log.parquet").dropna(subset=list(NUMERIC_COLUMNS) + list(CATEGORICAL_COLUMNS))
    profile = sorted(features.feature_deviation_profile(spark, medium).collect(), key=lambda r: r["slot"])
    for r in profile[: len(NUMERIC_COLUMNS)]:
        assert r["stddev"] == pytest.approx(log[r["feature"]].astype(float).std(ddof=1), rel=1e-9, abs=1e-12)
    for r in profile[len(NUMERIC_COLUMNS):]:
        column, value = r["feature"].split("=", 1)
        indicator = (log[column] == value).astype(float)
        assert r["stddev"] == pytest.approx(indicator.std(ddof=1), rel=1e-9, abs=1e-12)
        assert r["constant"] == (r["stddev"] == 0.0)
