"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node.  A conversation's turns
become positional columns of turn ids, and one SQL ROLLUP over them counts all
its beginnings together; ``grouping_id`` tells how many turns each group has.
Longer conversations go on in further blocks of columns.  A block is keyed by
the node that the block before it ended at, so all blocks are rolled up in the
same job, however long a conversation is.

Sums over subtrees need no walk through the tree.  The smallest member of a
node is the smallest member of every node below it that it passes through, so
each node belongs to one conversation, and a subtree's sum is the sum over the
conversations in it, less what the first of them has above it.

Turns are told apart by two 64-bit hashes of role and text.  Null roles and
texts are empty ones.  Turns that share a conversation's position are ordered
by role and text.  An empty table has no nodes, not even the root.  Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.saving import saved

HASHES = ("a", "b")


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1, by ``turn``, null first), ``role`` and ``text``."""
    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return said.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def placed(turn: Column, position: Column, name: str) -> Column:
    """What a turn at a position adds to the hash of a beginning; 0 for a missing turn."""
    return F.when(turn.isNotNull(), F.xxhash64(position, turn[name])).otherwise(0)


def column_blocks(turns: DataFrame, width: int) -> DataFrame:
    """One row for each conversation and block: turn ids ``t1`` to ``t<width>``, and the node before them.

    ``turns`` has ``conv_id``, ``position`` from 1, ``role`` and ``text``.  A
    row with a null position stands for a conversation without turns.
    """
    turn = F.when(
        F.col("position").isNotNull(),
        F.struct(
            *(F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate(HASHES)),
            F.octet_length("text").cast("long").alias("bytes"),
        ),
    )
    all_turns = Window.partitionBy("conv_id")
    before = all_turns.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    step = F.coalesce(F.col("position") - 1, F.lit(0)).cast("long")
    told = turns.select("conv_id", F.col("position").cast("long").alias("position"), turn.alias("turn"), step.alias("step")).select(
        "conv_id",
        "turn",
        (F.col("step") % width).alias("slot"),
        F.floor(F.col("step") / width).alias("block"),
        F.count("position").over(all_turns).alias("length"),
        *(F.coalesce(F.bit_xor(placed(F.col("turn"), F.col("position"), n)).over(before), F.lit(0)).alias(n) for n in HASHES),
    )
    at = lambda slot, value: F.max(F.when(F.col("slot") == slot, F.col(value)))
    return told.groupBy("conv_id", "block").agg(
        F.max("length").alias("length"),
        *(at(0, n).alias(f"before_{n}") for n in HASHES),
        *(at(i, "turn").alias(f"t{i + 1}") for i in range(width)),
    )


def roll_up(blocks: DataFrame, width: int, totals: dict[str, str]) -> DataFrame:
    """``totals`` of every beginning, with its smallest ``conv_id``, its ``depth`` and the ``turns`` of its last block."""
    names = [f"t{i + 1}" for i in range(width)]
    grouped = blocks.sparkSession.sql(
        f"""
        SELECT block, before_a, before_b, array_compact(array({", ".join(names)})) AS turns,
               {width} - bit_count(grouping_id()) AS level,
               min(conv_id) AS conv_id, {", ".join(f"{sql} AS {name}" for name, sql in totals.items())}
        FROM {{blocks}}
        GROUP BY block, before_a, before_b, ROLLUP ({", ".join(names)})
        """,
        blocks=blocks,
    )
    # Groups with a missing turn repeat a shorter beginning, those without turns the end of the block before.
    real = (F.size("turns") == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0))
    depth = F.col("block") * width + F.col("level")
    return grouped.filter(real).withColumn("depth", depth).drop("level")


def node_hash(name: str, first: Column) -> Column:
    """A beginning's hash: that of the block before it and its own ``turns``, the first at position ``first``."""
    steps = F.transform("turns", lambda turn, i: placed(turn, first + i, name))
    return F.aggregate(steps, F.col(f"before_{name}"), lambda x, y: x.bitwiseXOR(y))


def prefix_trie(turns: DataFrame, width: int = 8) -> DataFrame:
    """One row for each node: its place in the tree, its members and the totals of its subtree.

    ``conv_id`` is the smallest member and with ``depth`` names the node;
    ``parent_conv_id`` does so for its parent.  ``saved_tokens`` counts the
    bytes that a cache of the subtree's turns saves: those of each node's last
    text, once for every member but the first.  ``a`` and ``b`` are the hashes
    that ``endings`` gives for the conversations that end at the node.
    """
    blocks = saved(column_blocks(turns, width), "turn-blocks")
    last = F.get("turns", F.size("turns") - 1)
    hashes = [node_hash(name, F.col("block") * width + 1).alias(name) for name in HASHES]
    counted = roll_up(blocks, width, {"n_convs": "count(*)", "longest": "max(length)"}).select(
        "conv_id", "depth", "n_convs", (F.col("longest") == F.col("depth")).alias("childless"), last.alias("last"), *hashes
    )
    own = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    bytes_saved = (F.col("n_convs") - 1) * F.coalesce("last.bytes", F.lit(0))
    nodes = saved(
        counted.withColumn("bytes_saved", bytes_saved).withColumn("above", F.coalesce(F.sum("bytes_saved").over(own), F.lit(0))),
        "trie-nodes",
    )
    firsts = nodes.groupBy("conv_id").agg(F.sum("bytes_saved").alias("saves"), F.max(F.col("childless").cast("long")).alias("leaf"))
    below = roll_up(blocks.join(firsts, "conv_id"), width, {"n_leaves": "sum(leaf)", "saves": "sum(saves)"})
    above = [F.col(n).bitwiseXOR(placed(F.col("last"), F.col("depth"), n)).alias(n) for n in HASHES]
    # A conversation's first own node hangs below another conversation's; the others hang below each other.
    begins = nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", *above), "depth").alias("top")).select("conv_id", "top.*")
    parents = begins.filter("depth > 0").join(nodes.select(F.col("conv_id").alias("upper"), *HASHES), [*HASHES]).select("conv_id", "depth", "upper")
    linked = nodes.join(parents, ["conv_id", "depth"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("upper", "conv_id"))
    )
    linked = saved(linked.drop("upper", "last"), "trie-parents")
    children = linked.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    return (
        linked.join(children.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left")
        .join(below.select("conv_id", "depth", "n_leaves", "saves"), ["conv_id", "depth"])
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            (F.col("saves") - F.col("above")).alias("saved_tokens"),
            *HASHES,
        )
    )


def endings(turns: DataFrame) -> DataFrame:
    """Every conversation with the hashes ``a`` and ``b`` of the node that it ends at."""
    told = turns.withColumn("turn", F.struct(*(F.xxhash64(F.lit(s), "role", "text").alias(n) for s, n in enumerate(HASHES))))
    step = lambda n: F.when(F.col("position").isNotNull(), placed(F.col("turn"), F.col("position").cast("long"), n)).otherwise(0)
    return told.groupBy("conv_id").agg(*(F.bit_xor(step(n)).alias(n) for n in HASHES))


def id_digests(members: DataFrame, span: int = 4096) -> DataFrame:
    """For each ``a`` and ``b``: SHA-256 of the members' decimal ids, ascending, joined by commas.

    Ids are joined in ranges of ``span`` before they move, and each digest is
    fed one range after the other, so a task never holds a whole group.
    """
    parts = (
        members.groupBy(*HASHES, F.expr(f"conv_id div {span}").alias("part"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select(*HASHES, "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done: list[tuple[int, int, str]] = []
        for batch in batches:
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield as_batch(done)
            done.clear()
        if node is not None:
            yield as_batch([(*node, state.hexdigest())])

    def as_batch(rows):
        kinds = (pa.int64(), pa.int64(), pa.string())
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*HASHES, "ends_sha256"])

    ordered = parts.repartition(*HASHES).sortWithinPartitions(*HASHES, "part")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")
