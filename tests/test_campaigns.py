"""Campaigns and silhouettes, against brute force."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from farpoint.operators.scoring import CentreModel, Scaling
from farpoint.operators.silhouette import row_silhouettes
from farpoint.plans import saved_models


def brute_force_campaigns(rows):
    out = set()
    for model in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == model]
        group = {h: {h} for r in own for h in r[3:]}
        for *_, a, b in own:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for h in group[b]:
                    group[h] = group[a]
        for hosts in {id(g): g for g in group.values()}.values():
            inside = [r for r in own if r[3] in hosts]
            out.add((model, min(hosts), len(hosts), len({r[1] for r in inside}), min(r[2] for r in inside), max(r[2] for r in inside)))
    return out


def test_campaigns_equal_brute_force(spark):
    r, start = random.Random(2), dt.datetime(2024, 3, 1)
    # A chain, a busy host, pairs and a host that connects to itself.
    links = [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("busy", f"b{i}") for i in range(50)]
    links += [(f"p{r.randrange(60)}", f"p{r.randrange(60)}") for _ in range(25)] + [("self", "self"), ("Z", "a")]
    rows = [(1, i % 90, start + dt.timedelta(minutes=r.randrange(999)), *link) for i, link in enumerate(links)]
    rows += [(2, i, start, *link) for i, link in enumerate(links) if i % 3] + rows[:5]
    schema = "model_id long, conn_id long, ts timestamp_ntz, src_host string, dst_host string"
    found = [tuple(f) for f in saved_models.campaigns(spark.createDataFrame(rows, schema)).collect()]
    assert set(found) == brute_force_campaigns(rows) and len(found) == len(set(found))
    swapped = [(*row[:3], row[4], row[3]) for row in rows]
    assert {tuple(f) for f in saved_models.campaigns(spark.createDataFrame(swapped, schema)).collect()} == set(found)
    assert saved_models.campaigns(spark.createDataFrame([], schema)).count() == 0


def test_campaigns_hold_all_flagged_connections(spark, small):
    found = saved_models.attack_campaigns(spark, small).toPandas()
    flagged = saved_models.detect_heldout_anomalies(spark, small).toPandas()
    assert found.groupby("model_id").connections.sum().ge(flagged.groupby("model_id").conn_id.nunique()).all()


def brute_force_silhouettes(x, near):
    squared = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    out = []
    for i, own in enumerate(near):
        same = (near == own) & (np.arange(len(x)) != i)
        others = [squared[i, near == c].mean() for c in set(near) - {own}]
        a, b = squared[i, same].mean() if same.any() else 0, min(others, default=0)
        out.append((b - a) / max(a, b) if same.any() and others and max(a, b) > 0 else 0.0)
    return np.array(out)


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = np.vstack((rng.normal(0, 1, (60, 2)), rng.normal(4, 2, (40, 2)), [[90.0, 90.0]]))
    centres = ((0.0, 0.0), (4.0, 4.0), (-500.0, 0.0), (90.0, 90.0))
    models = [CentreModel(1, 4, ("x", "y"), (0, 1, 2, 5), centres), CentreModel(2, 1, ("x", "y"), (0,), ((0.0, 0.0),))]
    rows = spark.createDataFrame(pd.DataFrame(x, columns=["x", "y"]))
    found = row_silhouettes(rows, models, Scaling({("x", "y"): {"x": 1.0, "y": 1.0}})).toPandas()
    near = ((x[:, None] - np.array(centres)[None]) ** 2).sum(axis=2).argmin(axis=1)
    expected = sorted(brute_force_silhouettes(x, near))
    assert sorted(found[found.model_id == 1].silhouette) == pytest.approx(expected, abs=1e-9)
    assert (found[found.model_id == 2].silhouette == 0).all()


def test_silhouettes_of_stored_models(spark, small):
    found = saved_models.cluster_silhouette(spark, small).toPandas()
    sizes = saved_models.cluster_sizes(spark, small).toPandas()
    assert found.rows.sum() == sizes.rows.sum() and len(found) == len(sizes)
    assert found.silhouette.isna().eq(found.rows == 0).all() and found.model_silhouette.between(-1, 1).all()
