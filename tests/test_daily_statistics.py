"""Scaling from stored daily statistics, against the same figures over all rows at once."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farpoint.operators.daily_statistics import scaling_by_day, update_days
from farpoint.plans.refresh import update_scaling_by_day
from farpoint.schema import NUMERIC_COLUMNS


def test_every_day_equals_all_rows_until_then(spark, small):
    log = pd.read_parquet(f"{small}/conn_log.parquet")
    log = log[np.isfinite(log[list(NUMERIC_COLUMNS)].astype(float)).all(axis=1)]
    arrived = log.received_at.dt.date
    found = update_scaling_by_day(spark, small).toPandas()
    assert len(found) == arrived.nunique() * len(NUMERIC_COLUMNS)
    for day in (arrived.min(), sorted(set(arrived))[5], arrived.max()):
        rows = log[arrived <= day]
        of_day = found[found.day == day].set_index("feature")
        assert set(of_day.total_rows) == {len(rows)} and set(of_day.day_rows) == {(arrived == day).sum()}
        for feature in NUMERIC_COLUMNS:
            values = rows[feature].astype(float)
            assert of_day["mean"][feature] == pytest.approx(values.mean(), rel=1e-9)
            expected = 0.0 if values.nunique() == 1 else values.std()
            assert of_day.deviation[feature] == pytest.approx(expected, rel=1e-9, abs=0.0, nan_ok=True)


def test_days_are_added_and_replaced(spark, scratch):
    first, second, third = (dt.date(2024, 3, d) for d in (1, 2, 3))

    def rows(*values):
        at = lambda d: dt.datetime.combine(d, dt.time(23, 59))
        return spark.createDataFrame([(at(d), v, 0.1) for d, v in values], "at timestamp_ntz, x double, same double")

    def figures():
        return {(r["day"], r["feature"]): tuple(r)[2:] for r in scaling_by_day(spark, scratch).collect()}

    assert figures() == {}
    update_days(rows((first, 5.0)), "at", ["x", "same"], scratch)
    assert figures() == {(first, "x"): (1, 1, 5.0, None), (first, "same"): (1, 1, 0.1, None)}
    log = rows((first, 99.0), (second, 7.0), (second, 9.0), (second, None), (second, float("nan")))
    update_days(log, "at", ["x", "same"], scratch, [second])
    after = figures()
    assert after[second, "x"] == (2, 3, 7.0, 2.0) and after[second, "same"] == (2, 3, 0.1, 0.0) and after[first, "x"][2] == 5.0
    update_days(log, "at", ["x", "same"], scratch, [second])
    assert figures() == after
    update_days(log, "at", ["x", "same"], scratch, [first, third])
    assert figures()[first, "x"][2] == 99.0 and (third, "x") not in figures()
    update_days(log.where(F.lit(False)), "at", ["x", "same"], scratch, [first, second])
    assert figures() == {}
