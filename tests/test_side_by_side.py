"""k-means for several cluster counts at once, and the search by matrix products."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from farpoint.functions.nearest import CentreSearch
from farpoint.operators import side_by_side, trained
from farpoint.operators.mllib_stages import kmeans_model


def test_a_round_reads_the_rows_once_for_all_k(spark, monkeypatch):
    # Made-up log: six tight groups of connections, one of them far from zero.
    rng = np.random.default_rng(5)
    groups = [(1e6 + 50 * (g % 3), 40.0 * (g // 3), "ab"[g % 2]) for g in range(6)]
    rows = [(x + float(rng.normal()), y + float(rng.normal()), kind) for x, y, kind in groups for _ in range(50)]
    log = spark.createDataFrame(rows, "x double, y double, kind string")
    rounds, means = [], side_by_side.PackedRows.means
    monkeypatch.setattr(side_by_side.PackedRows, "means", lambda self, centres: rounds.append(set(centres)) or means(self, centres))
    sweep = trained.train_sweep(spark, log, [2, 6], ["x", "y"], ["kind"], partitions=3)
    assert {2, 6} in rounds and len(rounds) <= 2 + 20
    sizes = sweep.detector.sizes
    assert sum(sizes[2].values()) == 300 and sorted(sizes[6].values()) == [50] * 6
    # Each centre is the mean of its rows, in the encoding's slots.
    deviation = np.std([r[:2] for r in rows], axis=0, ddof=1)
    expected = sorted((np.mean([r[:2] for r in rows[i : i + 50]], axis=0) / deviation).tolist() for i in range(0, 300, 50))
    found = sorted(list(c[:2]) for c in sweep.single(6).model.centres)
    assert np.allclose(found, expected, rtol=0, atol=1e-6)


def test_a_pipeline_keeps_centres_fitted_elsewhere(spark, scratch):
    centres = [(0.1, 2.0), (3.0, 1 / 3), (5.0, 5.0)]
    PipelineModel(stages=[kmeans_model(spark, centres, 4)]).write().save(scratch)
    (stage,) = PipelineModel.load(scratch).stages
    assert sorted(tuple(map(float, c)) for c in stage.clusterCenters()) == centres
    assert (stage.getK(), stage.getMaxIter(), stage.getInitMode()) == (4, 20, "k-means||")


@pytest.mark.parametrize("spread", [1.0, 1e4])
def test_products_find_what_exact_sums_find(spread):
    rng = np.random.default_rng(1)
    on = [rng.random(3), rng.random(5) * 9]
    centres = rng.normal(size=(30, 4 + 8)) * spread
    centres[7] = centres[3]  # a tie for every row near both
    search = CentreSearch(centres, 4, on)
    values = list(rng.normal(size=(4, 5_000)) * spread)
    values[0][:2] = np.nan, np.inf
    for j in range(4):
        values[j][10:20] = centres[3, j]
    indexes = [rng.integers(-1, len(o), 5_000) for o in on]
    position, dist = search.nearest(values, indexes)
    exact, squared = search.compared(values, indexes)
    assert np.array_equal(position, exact) and np.array_equal(dist, np.sqrt(np.maximum(squared, 0)), equal_nan=True)
    assert search.likely(values, indexes)[1].mean() > 0.9


def test_heavy_candidates_outweigh_far_ones():
    # Two large groups and ten single points beyond them: with three centres both groups keep one of their own.
    points = np.array([[0.0, 0.0], [10.0, 0.0], *([30.0 + 0.1 * i, 0.0] for i in range(10))])
    weights = np.array([1e6, 1e6] + [1.0] * 10)
    for seed in range(5):
        centres = side_by_side.centres_of_candidates(points, weights, 3, seed)
        assert np.abs(centres[:, 0, None] - [0, 10]).min(axis=0).max() < 0.01


def test_a_round_sums_rows_in_small_pieces_and_in_doubles(monkeypatch):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(5_000, 3)).astype(np.float32)
    centres = np.vstack((rng.normal(size=(4, 3)), np.full((1, 3), 1e3)))  # nothing is near the last one
    product = side_by_side.product_form(CentreSearch(centres, 3))
    found = []
    for chunk in (700, 10_000):
        monkeypatch.setattr(side_by_side, "CHUNK", chunk)
        found.append(side_by_side.nearest_centres(product, values, np.zeros((1, 0), dtype=np.int32), np.zeros(5_000, dtype=np.int32))[0])
    assert np.array_equal(*found)
    members = np.bincount(found[0], minlength=5)
    sums = side_by_side.sums_by_centre(values.astype(np.float64), found[0], members)
    expected = [values[found[0] == c].sum(axis=0, dtype=np.float64) for c in range(5)]
    assert members[4] == 0 and np.allclose(sums, expected, rtol=0, atol=1e-10)
