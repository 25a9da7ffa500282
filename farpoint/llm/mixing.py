"""Mixing sources to target weights under a token budget.

Weights belong to the nodes of a tree, such as domain, language and source.  A
node's budget is divided among its children by weight.  A child can't take
more tokens than it has for the allowed number of epochs; what it leaves goes
to its siblings, and only what all of them leave goes back to the parent's
siblings.  A leaf then reads its documents in a seeded order, epoch after
epoch, until its budget is used; the document that crosses the end is taken
whole.

Nothing is ordered as a whole: tokens are summed in hash ranges of each leaf's
order, and only the range in which the budget ends is sorted, so one source
may hold most of the documents.

A null node value is a node of its own.  Documents without tokens are never
chosen.  Repeated rows count and are chosen separately.  Other columns are
kept.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.session import work_folder

RANGES = 4096


def divide(children: DataFrame, parents: DataFrame | None, levels: Sequence[str], weights: Mapping[str, float], budget: float) -> DataFrame:
    """Budgets of the nodes at the last of ``levels``, from their parents' budgets.

    Children that run out first have the smallest capacity for their weight.
    In that order a child is full if it can't take its share of what the
    earlier ones leave; the others divide the rest by weight.
    """
    *above, _ = levels
    path = F.concat_ws("/", *(F.coalesce(c, F.lit("")) for c in levels))
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    weight = F.coalesce(known[path], F.lit(1.0)) if weights else F.lit(1.0)
    nodes = children.groupBy(*levels).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
    nodes = nodes.filter("weight > 0")
    if parents is None:
        nodes = nodes.withColumn("parent_budget", F.lit(float(budget)))
    else:
        up = parents.select(*(F.col(c).alias(f"_{c}") for c in above), F.col("budget").alias("parent_budget"))
        same = [nodes[c].eqNullSafe(up[f"_{c}"]) for c in above]
        nodes = nodes.join(up, same).drop(*(f"_{c}" for c in above))
    order = Window.partitionBy(*above or [F.lit(0)]).orderBy(F.col("capacity") / F.col("weight"), path)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
    return (
        nodes.withColumn("share", rest / F.sum("weight").over(later))
        .withColumn("open_share", F.when(F.col("capacity") > F.col("share") * F.col("weight"), F.col("share")))
        .withColumn("open_share", F.first("open_share", ignorenulls=True).over(everyone))
        .withColumn("budget", F.least("capacity", F.coalesce(F.col("open_share") * F.col("weight"), "capacity")))
        .select(*levels, "budget")
    )


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float) -> DataFrame:
    """Divide ``budget`` from the root down to the leaves; ``leaves`` has a capacity for each leaf."""
    nodes = None
    for depth in range(1, len(levels) + 1):
        nodes = divide(leaves, nodes, levels[:depth], weights, budget)
    return nodes


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    levels: Sequence[str],
    weights: Mapping[str, float] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 17,
) -> DataFrame:
    """The chosen documents, one row for each epoch that reads them, with ``epoch`` and ``n_tokens``.

    ``weights`` gives a node's weight among its siblings by its path, such as
    ``"web/en"``; others have weight 1.  The budget is ``budget_share`` of all
    tokens of the table.
    """
    spark = docs.sparkSession
    sizes, plan, cuts = (work_folder(spark, f"mixing-{name}") for name in ("sizes", "plan", "cuts"))
    docs = docs.withColumn("n_tokens", tokens.cast("long"))
    docs.select("doc_id", *levels, "n_tokens").filter("n_tokens > 0").write.parquet(sizes)
    sized = spark.read.parquet(sizes)
    leaves = sized.groupBy(*levels).agg(F.sum("n_tokens").alias("available"))
    leaves = leaves.withColumn("capacity", F.col("available") * F.lit(float(max_epochs)))
    total = sized.agg(F.sum("n_tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, levels, weights or {}, total * budget_share)

    def with_leaf(rows: DataFrame, leaf: DataFrame) -> DataFrame:
        up = leaf.withColumnsRenamed({c: f"_{c}" for c in levels})
        return rows.join(up, [rows[c].eqNullSafe(up[f"_{c}"]) for c in levels]).drop(*(f"_{c}" for c in levels))

    # Rounding may leave a budget a fraction of a token below whole epochs.
    epochs = F.floor(F.col("_budget") / F.col("_available") + 1e-9)
    with_leaf(leaves.withColumnRenamed("available", "_available").drop("capacity"), budgets.withColumnRenamed("budget", "_budget")).select(
        *levels, epochs.alias("_epochs"), F.greatest(F.col("_budget") - epochs * F.col("_available"), F.lit(0.0)).alias("_rest")
    ).write.parquet(plan)
    leaf_plan = spark.read.parquet(plan)

    place = F.xxhash64(F.lit(seed), "_epochs", "doc_id")
    bucket = F.pmod(F.shiftrightunsigned(place, 40), F.lit(RANGES)).alias("_range")
    before = Window.partitionBy(*levels).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = with_leaf(sized, leaf_plan).groupBy(*levels, "_epochs", "_rest", bucket).agg(F.sum("n_tokens").alias("size"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    ranges.groupBy(*levels, "_epochs", "_rest").agg(
        F.max(F.when(F.col("_before") < F.col("_rest"), F.struct("_range", "_before"))).alias("_cut")
    ).write.parquet(cuts)

    placed = with_leaf(docs.filter("n_tokens > 0"), spark.read.parquet(cuts)).withColumn("_range", bucket)
    last = F.coalesce(F.col("_range") < F.col("_cut._range"), F.lit(False))
    whole = F.when(F.col("_epochs") > 0, F.sequence(F.lit(0).cast("long"), F.col("_epochs") - 1)).otherwise(F.array())
    read = placed.withColumn("epoch", F.explode(F.concat(whole, F.when(last, F.array("_epochs")).otherwise(F.array()))))
    inside = Window.partitionBy(*levels).orderBy(place, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        placed.filter(F.col("_range") == F.col("_cut._range"))
        .withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)) + F.col("_cut._before"))
        .filter("_inside < _rest")
        .withColumn("epoch", F.col("_epochs"))
    )
    extra = ["_epochs", "_rest", "_cut", "_range", "_inside"]
    return read.drop(*extra).unionByName(crossing.drop(*extra))
