"""Vocabularies, one-hot encoding and scaling, against hand-computed cases and MLlib."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from farpoint.operators.features import fit_encoding, indicator_deviation
from farpoint.operators.mllib_stages import fit_preprocessing
from farpoint.plans import features


def vocabulary(encoding, column="x"):
    rows = encoding.vocabulary.where(F.col("column_name") == column).orderBy("idx").collect()
    assert [r["idx"] for r in rows] == list(range(len(rows)))
    return [(r["value"], r["n"]) for r in rows]


def test_vocabulary_orders_by_count_then_binary_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",)], "x string")
    assert vocabulary(fit_encoding(df, [], ["x"])) == [("c", 2), ("B", 1), ("a", 1), ("b", 1)]


def test_one_hot_keeps_every_slot(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "c"), (4.0, "c")], "n double, x string")
    encoding = fit_encoding(df, numeric=["n"], categorical=["x"])
    rows = {r["n"]: r["v"] for r in encoding.indexed(df).select("n", encoding.raw_slots().alias("v")).collect()}
    assert rows[1.0] == [1.0, 0.0, 0.0, 1.0]  # n, then c, a, b
    assert all(sum(v[1:]) == 1.0 for v in rows.values())
    unseen = spark.createDataFrame([(1.0, "z")], "n double, x string")
    assert encoding.indexed(unseen).select(encoding.raw_slots()).first()[0] == [1.0, 0.0, 0.0, 0.0]


def test_vocabulary_of_many_values(spark):
    # Values v0 to v149999; every third one occurs twice.
    df = spark.range(150_000).selectExpr("id", "explode(array_repeat('v' || id, if(id % 3 = 0, 2, 1))) AS x")
    encoding = fit_encoding(df, numeric=["id"], categorical=["x"])
    assert encoding.sizes == {"x": 150_000}
    expected = sorted(range(150_000), key=lambda i: (i % 3 != 0, f"v{i}"))
    assert [v for v, _ in vocabulary(encoding)] == [f"v{i}" for i in expected]
    some = encoding.indexed(df.where("id IN (0, 77777, 149999)")).select("id", encoding.indicators("x").alias("v")).distinct()
    assert {r["id"]: (len(r["v"]), r["v"].index(1.0), sum(r["v"])) for r in some.collect()} == {
        i: (150_000, expected.index(i), 1.0) for i in (0, 77777, 149999)
    }


def test_indicator_deviation_matches_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.0,), (1.0,), (1.0,)], "v double")
    found = df.agg(F.stddev_samp("v"), indicator_deviation(F.sum("v"), 5), indicator_deviation(F.lit(1), 1)).first()
    assert found[1] == pytest.approx(found[0], rel=1e-12)
    assert found[2] is None


def test_constant_slot_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0, "a"), (5.0, "a"), (5.0, "a")], "n double, x string")
    encoding = fit_encoding(df, numeric=["n"], categorical=["x"])
    assert [r["stddev"] for r in encoding.profile().collect()] == [0.0, 0.0]
    assert encoding.indexed(df).select(encoding.scaled_slots()).first()[0] == [0.0, 0.0]


def test_arrays_of_stored_connections(spark, small):
    sizes = {c: n for c, n in features.category_index(spark, small).groupBy("column_name").count().collect()}
    encoded = features.one_hot_encode(spark, small).collect()
    raw = {r["conn_id"]: r["features_raw"] for r in features.assemble_features(spark, small).collect()}
    assert len(encoded) > 100
    for row in encoded:
        parts = [row[f"{c}_vec"] for c in ("protocol_type", "service", "flag")]
        assert [len(p) for p in parts] == [sizes[c] for c in ("protocol_type", "service", "flag")]
        assert all(sorted(p)[-2:] == [0.0, 1.0] for p in parts)
        assert len(raw[row["conn_id"]]) == 38 + sum(sizes.values())


def test_unseen_category_fails_by_default_and_keep_adds_a_slot(spark):
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "b")], "n double, x string")
    unseen = spark.createDataFrame([(1.0, "z")], "n double, x string")
    strict = fit_preprocessing(train, numeric=["n"], categorical=["x"])
    with pytest.raises(Exception):
        strict.transform(unseen).collect()
    lenient = fit_preprocessing(train, numeric=["n"], categorical=["x"], handle_invalid="keep")
    dense = lenient.transform(unseen).select(vector_to_array("featuresVector").alias("v")).first()["v"]
    assert dense == [1.0, 0.0, 0.0, 1.0]


def test_expression_encoding_matches_mllib_pipeline(spark, small):
    expressions = {r["conn_id"]: r["features"] for r in features.scale_features(spark, small).collect()}
    mllib = {r["conn_id"]: r["dense"] for r in features.densify_features(spark, small).collect()}
    assert expressions.keys() == mllib.keys()
    for key, vector in expressions.items():
        assert vector == pytest.approx(mllib[key], rel=1e-9, abs=1e-12)


def test_category_index_law(spark, small):
    rows = features.category_index(spark, small).collect()
    for column in {r["column_name"] for r in rows}:
        ordered = sorted((r for r in rows if r["column_name"] == column), key=lambda r: r["idx"])
        assert [r["idx"] for r in ordered] == list(range(len(ordered)))
        assert all(a["n"] >= b["n"] for a, b in zip(ordered, ordered[1:]))


def test_incomplete_rows_are_quarantined_with_their_null_columns(spark, small):
    rows = features.incomplete_feature_rows(spark, small).collect()
    assert rows and all(r["null_columns"] for r in rows)
    log = spark.read.parquet(f"{small}/conn_log.parquet")
    expected = log.where(" OR ".join(f"`{c}` IS NULL" for c in log.columns[5:-1])).count()
    assert sum(1 for r in rows if r["table_name"] == "conn_log") == expected
