"""The one-hot detector from training to flags by the saved bundle."""

import math

import pytest

from farpoint.operators import features, trained
from farpoint.operators.detector_store import versions


def test_saving_again_keeps_the_older_version(spark, scratch):
    # Made-up log: two groups of connections.
    schema = "x double, y double, kind string"
    log = spark.createDataFrame([(i % 2 * 10.0 + i * 0.01, 1.0, "ab"[i % 2]) for i in range(50)], schema)
    fitted = trained.train(spark, log, ["x", "y"], ["kind"], k=2)
    first = trained.save(spark, fitted, scratch)
    with pytest.raises(FileExistsError):
        trained.save(spark, fitted, scratch)
    second = trained.save(spark, fitted, scratch, overwrite=True)
    assert [v.split("/")[-1] for v in versions(spark, scratch)] == [v.split("/")[-1] for v in (first, second)]
    again = trained.load(spark, scratch)
    assert again.model == fitted.model and again.detector.thresholds == fitted.detector.thresholds
    assert sorted(again.flag(log, ["x"]).collect()) == sorted(fitted.flag(log, ["x"]).collect())
