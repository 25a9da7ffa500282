"""k-means for several cluster counts at once, over rows packed as matrices.

The rows are packed once and stay in the executors.  Every round then reads
them once for all models and finds the nearest centres by matrix products, so
nine models cost far less than nine fits.  A round's products are in single
precision, on values with their mean taken off, whose size the deviation
bounds; sums are doubles.  Thresholds and distances are not taken from here:
they come from an exact search with the final centres.

All models share the candidates of one k-means|| start: two rounds draw rows
with a chance that grows with their squared distance from those drawn before.
Each model starts from the k-means++ centres of the candidates, weighted by the
rows nearest to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.nearest import CentreSearch, category_indexes, numbers
from farpoint.operators.features import Encoding, index_column
from farpoint.operators.kmeans import gathered_means, total_batches
from farpoint.operators.mllib_stages import kmeans_stage
from farpoint.operators.scoring import OneHotBlock, scaled_values

# Rows whose distances are held at once, few enough for a core's cache.
CHUNK = 2_000
START_ROUNDS = 2


def packed_rows(rows: DataFrame, encoding: Encoding, means: Sequence[float | None]) -> DataFrame:
    """Indexed rows as matrices of scaled values less their mean, and the distinct categories of each matrix.

    ``kinds`` lists the category indexes that occur together and ``kind`` says which of these a row has.
    """
    deviations, width = encoding.deviations, len(encoding.numeric)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.zeros((len(batch), width), dtype=np.float32)
            for j, (mean, deviation) in enumerate(zip(means, deviations, strict=True)):
                values[:, j] = scaled_values(numbers(batch.column(j)) - (mean or 0.0), deviation)
            kinds, kind = np.zeros((1, 0), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            if batch.num_columns > width:
                indexes = np.stack([category_indexes(c) for c in batch.columns[width:]], axis=1)
                kinds, kind = np.unique(indexes, axis=0, return_inverse=True)
            packed = (values, kinds.astype(np.int32), kind.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in packed], ["matrix", "kinds", "kind"])

    inputs = [F.col(c).cast("double") for c in encoding.numeric] + [F.col(index_column(c)) for c in encoding.categorical]
    return rows.select(*inputs).mapInArrow(pack, "matrix binary, kinds binary, kind binary")


class PackedRows:
    """Packed rows that stay in the executors, and the passes of a fit over them."""

    def __init__(self, packed: DataFrame, dense: int, blocks: Sequence[OneHotBlock]):
        self.packed, self.dense, self.on_values = packed, dense, [np.array(b.on_values) for b in blocks]
        self.width = dense + sum(map(len, self.on_values))

    def search(self, centres: np.ndarray) -> CentreSearch:
        return CentreSearch(centres, self.dense, self.on_values)

    def chunks(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """A function that unpacks each matrix of the batches into values, kinds and each row's kind."""
        dense, blocks = self.dense, len(self.on_values)

        def unpack(batches):
            for batch in batches:
                for matrix, kinds, kind in zip(*batch.columns, strict=True):
                    kind = np.frombuffer(kind.as_buffer(), dtype=np.int32)
                    values = np.frombuffer(matrix.as_buffer(), dtype=np.float32).reshape(len(kind), dense)
                    # Without categorical columns all rows are of one kind.
                    kinds = np.frombuffer(kinds.as_buffer(), dtype=np.int32).reshape(-1, blocks) if blocks else np.zeros((1, 0), dtype=np.int32)
                    yield values, kinds, kind

        return unpack

    def means(self, centres: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each model the rows nearest to every centre: how many there are, and their mean slot values."""
        searches = [(key, self.search(c)) for key, c in centres.items()]
        dense, width, unpack, sizes = self.dense, self.width, self.chunks(), list(map(len, self.on_values))

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            products = [product_form(search) for _, search in searches]
            totals = [np.zeros((search.size, width + 1)) for _, search in searches]
            for values, kinds, kind in unpack(batches):
                # The last column of a block is for values without a slot.
                slots = [kinds[:, b][kind] % (size + 1) for b, size in enumerate(sizes)]
                doubles = values.astype(np.float64)
                for product, total in zip(products, totals, strict=True):
                    position, _ = nearest_centres(product, values, kinds, kind)
                    members = np.bincount(position, minlength=len(total))
                    total[:, :dense] += sums_by_centre(doubles, position, members)
                    total[:, width] += members
                    start = dense
                    for slot, size in zip(slots, sizes, strict=True):
                        counts = np.bincount(position * (size + 1) + slot, minlength=len(total) * (size + 1))
                        total[:, start : start + size] += counts.reshape(len(total), -1)[:, :size]
                        start += size
            yield from total_batches([key for key, _ in searches], totals)

        on = np.concatenate(([1.0] * dense, *self.on_values))
        return gathered_means(self.packed.mapInArrow(sums, "model_id long, centre long, slot long, total double"), searches, on)

    def cost(self, centres: np.ndarray) -> float:
        """Summed squared distance of all rows to the nearest of the centres."""
        search, unpack = self.search(centres), self.chunks()

        def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product = product_form(search)
            total = sum((float(squared_to_nearest(product, *chunk).sum(dtype=np.float64)) for chunk in unpack(batches)), 0.0)
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["cost"])

        return self.packed.mapInArrow(costs, "cost double").agg(F.sum("cost")).first()[0] or 0.0

    def drawn(self, centres: np.ndarray, per_cost: float, seed: Sequence[int]) -> np.ndarray:
        """Slots of rows drawn with a chance of ``per_cost`` times their squared distance to the nearest centre."""
        search, unpack, on_values, width = self.search(centres), self.chunks(), self.on_values, self.width

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product, random = product_form(search), np.random.default_rng([*seed, TaskContext.get().partitionId()])
            for values, kinds, kind in unpack(batches):
                chosen = np.flatnonzero(random.random(len(kind)) < per_cost * squared_to_nearest(product, values, kinds, kind))
                slots = np.zeros((len(chosen), width))
                slots[:, : values.shape[1]] = values[chosen]
                start = values.shape[1]
                for b, on in enumerate(on_values):
                    index = kinds[kind[chosen], b]
                    known = np.flatnonzero(index >= 0)
                    slots[known, start + index[known]] = on[index[known]]
                    start += len(on)
                yield pa.RecordBatch.from_arrays([pa.array(slots.tolist(), pa.list_(pa.float64()))], ["slots"])

        found = self.packed.mapInArrow(draw, "slots array<double>").toArrow()["slots"].to_pylist()
        return np.array(found).reshape(-1, width)


def product_form(search: CentreSearch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Centres for ``nearest_centres``: factors, squared lengths and the tables of the one-hot blocks."""
    return (-2 * search.dense).astype(np.float32), (search.dense**2).sum(axis=0), search.blocks


def nearest_centres(product, values: np.ndarray, kinds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and its squared distance less the squared length of the row's numeric values."""
    factors, lengths, tables = product
    of_kind = lengths + sum(table[kinds[:, b]] for b, table in enumerate(tables)) + np.zeros((len(kinds), 1))
    of_kind = of_kind.astype(np.float32)
    position, least = np.empty(len(kind), dtype=np.int64), np.empty(len(kind), dtype=np.float32)
    for start in range(0, len(kind), CHUNK):
        part = slice(start, start + CHUNK)
        apart = values[part] @ factors
        apart += of_kind[kind[part]] if tables else of_kind
        position[part] = found = apart.argmin(axis=1)
        least[part] = apart[np.arange(len(found)), found]
    return position, least


def sums_by_centre(values: np.ndarray, position: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Summed values of each centre's rows; ``members`` counts them."""
    # Sorting small integers takes one pass over them.
    order = np.argsort(position.astype(np.min_scalar_type(len(members))), kind="stable")
    filled = np.flatnonzero(members)
    sums = np.zeros((len(members), values.shape[1]))
    if len(filled):
        sums[filled] = np.add.reduceat(values[order], (np.cumsum(members) - members)[filled], axis=0)
    return sums


def squared_to_nearest(product, values: np.ndarray, kinds: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Squared distance of each row to its nearest centre; 0 where it can't be told from 0."""
    lengths = (values * values).sum(axis=1)
    squared = nearest_centres(product, values, kinds, kind)[1] + lengths
    return np.where(squared > 1e-5 * (1 + lengths), squared, 0)


def starting_centres(rows: PackedRows, ks: Sequence[int], seed: int) -> dict[int, np.ndarray]:
    """Each model's starting centres, from candidates that all models share."""
    origin = np.zeros((1, rows.width))
    candidates = rows.means({0: origin})[0][1]
    for step in range(START_ROUNDS):
        cost = rows.cost(candidates)
        if cost > 0:
            candidates = np.vstack((candidates, rows.drawn(candidates, 2 * max(ks) / cost, [seed, step])))
    weights, _ = rows.means({0: candidates})[0]
    return {k: centres_of_candidates(candidates[weights > 0], weights[weights > 0], k, seed) for k in ks}


def centres_of_candidates(points: np.ndarray, weights: np.ndarray, k: int, seed: int, rounds: int = 30) -> np.ndarray:
    """At most ``k`` centres of a few weighted points, by k-means++ and then weighted means."""
    random = np.random.default_rng([seed, k])
    centres, cost = np.empty((0, points.shape[1])), weights.astype(np.float64)
    apart = np.full(len(points), np.inf)
    while len(centres) < k and cost.sum() > 0:
        chosen = points[random.choice(len(points), p=cost / cost.sum())]
        centres = np.vstack((centres, chosen))
        apart = np.minimum(apart, ((points - chosen) ** 2).sum(axis=1))
        cost = weights * apart
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        members = (nearest == np.arange(len(centres))[:, None]) * weights
        sizes = members.sum(axis=1, keepdims=True)
        centres = np.where(sizes > 0, members @ points / np.maximum(sizes, 1), centres)
    return centres


def fit_side_by_side(
    rows: DataFrame, encoding: Encoding, blocks: Sequence[OneHotBlock], ks: Sequence[int], seed: int = 1, tasks: int | None = None
) -> dict[int, np.ndarray]:
    """Euclidean k-means centres for each of ``ks`` over indexed rows, in the encoding's scaled slots.

    ``tasks`` spreads the packed rows over so many tasks.  Rounds and tolerance are those of ``kmeans_stage``: a model is done when no
    centre moves farther than the tolerance.  An empty centre stays where it is.
    """
    names = encoding.numeric
    averages = rows.agg(F.count("*"), *(F.avg(F.col(c).cast("double")) for c in names)).first()[1:]
    packed = packed_rows(rows, encoding, averages)
    packed = (packed.repartition(tasks) if tasks else packed).persist(StorageLevel.MEMORY_AND_DISK)
    stage = kmeans_stage(max(ks), seed)
    try:
        table = PackedRows(packed, len(names), blocks)
        centres = starting_centres(table, ks, seed)
        moving = set(ks)
        for _ in range(stage.getMaxIter()):
            for k, (sizes, means) in table.means({k: centres[k] for k in sorted(moving)}).items():
                moved = np.where(sizes[:, None] > 0, means, centres[k])
                if ((moved - centres[k]) ** 2).sum(axis=1).max() <= stage.getTol() ** 2:
                    moving.discard(k)
                centres[k] = moved
            if not moving:
                break
    finally:
        packed.unpersist()
    offsets = np.zeros(table.width)
    offsets[: len(names)] = [float(scaled_values(np.array([m or 0.0]), s)[0]) for m, s in zip(averages, encoding.deviations)]
    return {k: found + offsets for k, found in centres.items()}
