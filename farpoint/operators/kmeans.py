"""Reproducible k-means (Lloyd's algorithm) as DataFrame jobs.

The fit is deterministic, so any engine replays it: centre i starts at the
row of the connection id with the i-th smallest md5 hex digest of its decimal
text (the earliest received copy of that id); each round assigns every row to
its nearest centre (ties to the lowest id) and moves each centre to the mean
of its rows, an empty centre staying where it is.

Each round is one scan.  A task adds up its own rows per cluster and returns
only these sums, so the data never gathers in one place.  Several cluster
counts fit side by side: every model is searched in the same scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.nearest import CentreSearch, category_indexes, numbers
from farpoint.operators.scoring import CentreModel, OneHotBlock, Scaling

SLOT_PREFIX = "_slot"

# Rows that one task of an iterative fit holds at most, about 100 MB of feature vectors.
ROWS_PER_TASK = 250_000


def slot_names(width: int) -> list[str]:
    return [f"{SLOT_PREFIX}{j}" for j in range(width)]


def identity_scaling(width: int) -> Scaling:
    names = tuple(slot_names(width))
    return Scaling({names: {n: 1.0 for n in names}})


def slot_table(df: DataFrame, slots: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    """Project rows onto their feature slots, one double column per slot.

    One-hot slots are not among them: they are read through category index
    columns, which ``keep`` should carry.
    """
    return df.select(*keep, *[s.alias(n) for s, n in zip(slots, slot_names(len(slots)))])


def slot_columns(df: DataFrame) -> list[str]:
    """The slot columns of a slot table, in order."""
    return slot_names(sum(c.startswith(SLOT_PREFIX) for c in df.columns))


def digest(key: str = "conn_id") -> Column:
    """md5 hex digest of the key's decimal text."""
    return F.md5(F.col(key).cast("string"))


def smallest_digests(df: DataFrame, k: int, key: str = "conn_id") -> list[str]:
    """The k smallest distinct key digests, exactly.

    Repeated keys are combined first, so however many rows one key has, no
    more than k digests leave the executors.
    """
    distinct = df.select(digest(key).alias("_d")).distinct()
    return [r[0] for r in distinct.orderBy("_d").limit(k).collect()]


def initial_centres(
    slots: DataFrame,
    k: int,
    key: str = "conn_id",
    order: str = "received_at",
    blocks: Sequence[OneHotBlock] = (),
) -> list[tuple[float, ...]]:
    """Starting centres: the slot rows of the k keys with the smallest digests.

    For a key with several rows the earliest by ``order`` is used.  One-hot
    slots are rebuilt from the row's category index.
    """
    chosen = smallest_digests(slots, k, key)
    dense = slot_columns(slots)
    firsts = (
        slots.where(digest(key).isin(chosen))
        .groupBy(digest(key).alias("_d"))
        .agg(F.min(F.struct(order, *dense, *(b.index_column for b in blocks))).alias("_first"))
        .collect()
    )
    by_digest = {}
    for row in firsts:
        centre = [float(row["_first"][name]) for name in dense]
        for block in blocks:
            on = [0.0] * len(block.on_values)
            index = row["_first"][block.index_column]
            if index is not None:
                on[index] = block.on_values[index]
            centre += on
        by_digest[row["_d"]] = tuple(centre)
    return [by_digest[d] for d in chosen]


@dataclass
class LloydFit:
    """A fitted model and the cluster sizes of its last assignment round."""

    centres: list[tuple[float, ...]]
    sizes: list[int]

    def model(self, model_id: int, width: int, blocks: Sequence[OneHotBlock] = ()) -> CentreModel:
        return CentreModel(
            model_id=model_id,
            k=len(self.centres),
            features=tuple(slot_names(width)),
            cluster_ids=tuple(range(len(self.centres))),
            centres=tuple(self.centres),
            blocks=tuple(blocks),
        )


def lloyd(
    slots: DataFrame,
    starts: dict[int, list[tuple[float, ...]]],
    rounds: int,
    blocks: Sequence[OneHotBlock] = (),
) -> dict[int, LloydFit]:
    """Run Lloyd rounds for several models at once over a slot table.

    ``starts`` maps a model key (for example k) to its starting centres.
    """
    width = len(slot_columns(slots))
    fits = {key: LloydFit(list(centres), [0] * len(centres)) for key, centres in starts.items()}
    for _ in range(rounds):
        models = [fit.model(key, width, blocks) for key, fit in fits.items()]
        for key, (sizes, centres) in cluster_means(slots, models).items():
            fits[key].sizes = sizes.tolist()
            moved = zip(fits[key].centres, centres, sizes, strict=True)
            fits[key].centres = [tuple(new.tolist()) if n else old for old, new, n in moved]
    return fits


def cluster_means(slots: DataFrame, models: Sequence[CentreModel]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each model the rows nearest to every centre: how many there are, and their mean slot values.

    The models share their features and one-hot blocks.  A task returns one sum
    per model, centre and slot, and none for slots that are 0 in all its rows.
    """
    features, blocks = models[0].features, models[0].blocks
    searches = [(m.model_id, m.search()) for m in models]
    width = len(features) + sum(len(b.on_values) for b in blocks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts rows.
        totals = [np.zeros((search.size, width + 1)) for _, search in searches]
        for batch in batches:
            values = [numbers(batch.column(i)) for i in range(len(features))]
            indexes = [category_indexes(batch.column(len(features) + i)) for i in range(len(blocks))]
            for (_, search), total in zip(searches, totals, strict=True):
                position, _ = search.nearest(values, indexes)
                total[:, width] += np.bincount(position, minlength=search.size)
                for j, x in enumerate(values):
                    total[:, j] += np.bincount(position, weights=x, minlength=search.size)
                start = len(features)
                for block, index in zip(blocks, indexes, strict=True):
                    np.add.at(total, (position[index >= 0], start + index[index >= 0]), 1.0)
                    start += len(block.on_values)
        yield from total_batches([key for key, _ in searches], totals)

    rows = slots.select(*features, *(b.index_column for b in blocks))
    on = np.concatenate(([1.0] * len(features), *(b.on_values for b in blocks)))
    return gathered_means(rows.mapInArrow(sums, "model_id long, centre long, slot long, total double"), searches, on)


def total_batches(keys: Sequence[int], totals: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A task's sums per model, centre and slot, those that aren't 0."""
    for key, total in zip(keys, totals, strict=True):
        centre, slot = np.nonzero(total)
        columns = [np.full(len(centre), key), centre, slot, total[centre, slot]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["model_id", "centre", "slot", "total"])


def gathered_means(
    sums: DataFrame, searches: Sequence[tuple[int, CentreSearch]], on: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sizes and mean slot values of each model's clusters from the sums of all tasks.

    The slot after the last counts rows.  ``on`` is what a slot's sum counts: 1,
    or the scaled value of an indicator.
    """
    found = sums.groupBy("model_id", "centre", "slot").agg(F.sum("total").alias("total")).toArrow()
    model_id, centre, slot, total = (found[c].to_numpy() for c in found.column_names)
    width, means = len(on), {}
    for key, search in searches:
        table, own = np.zeros((search.size, width + 1)), model_id == key
        table[centre[own], slot[own]] = total[own]
        sizes = table[:, width].astype(np.int64)
        means[key] = sizes, table[:, :width] * on / np.maximum(sizes, 1)[:, None]
    return means


def fit_deterministic(
    slots: DataFrame,
    ks: Sequence[int],
    rounds: int,
    key: str = "conn_id",
    order: str = "received_at",
    blocks: Sequence[OneHotBlock] = (),
) -> dict[int, LloydFit]:
    """Fit reproducible k-means for each k over one slot table.

    The caller should persist ``slots``: every round scans it again.
    """
    largest = initial_centres(slots, max(ks), key, order, blocks)
    # The k smallest digests are a prefix of the largest k's, so one top-n serves every k.
    starts = {k: largest[:k] for k in ks}
    return lloyd(slots.drop(key, order), starts, rounds, blocks)


def iteration_tasks(rows: int, cores: int) -> int:
    """Tasks that an iterative fit over so many rows needs: one per core, more once they would hold too many rows."""
    return max(cores, -(-rows // ROWS_PER_TASK))


def spread_for_iterations(df: DataFrame) -> DataFrame:
    """Spread a table that an iterative fit scans repeatedly over the cluster's cores.

    The rows are counted first, so a larger table gives more tasks, not larger
    ones.  A table that has enough partitions keeps them.
    """
    tasks = iteration_tasks(df.count(), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df
