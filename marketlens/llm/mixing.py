"""Mixing sources to target token counts by entropy balancing.

The mix should differ as little as possible from the corpus (in relative entropy over its tokens) while
every group of a constraint, such as a source, reaches its target. The solution gives each document the
rate exp(sum of its groups' multipliers); Newton steps on the convex dual find the multipliers. Rates are
then rounded into whole copies so that every source's tokens stay near its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import row_hash, set_aside
from marketlens.llm.storage import stored

MAX_COPIES = 2
BIG = 0.01  # a document with over this share of its source's tokens is rounded on its own
PARTS = 64


def count_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, cap: float = MAX_COPIES) -> DataFrame:
    """Target tokens per source: `sizes` (source, source_size) plus `target`.

    Sources by code point, null last, take the weights in turn and share `budget` times all tokens. No
    target exceeds `cap` times its source's size; what a full source can't take goes to the others by weight.

    With sources ordered by how soon they fill (cap x size / weight), the first k are full for exactly one
    k, which a running sum finds without repeating the sharing.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    by_fill = Window.orderBy("fills_at", F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    weighted = sizes.withColumn("weight", weight).withColumn("fills_at", cap * F.col("source_size") / F.col("weight"))
    left = budget * F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level is what a unit of weight gets if all earlier sources are full. The first source that isn't sets it
    # for the rest; behind it, levels only sink.
    level = weighted.withColumn("level", left / open_weight)
    level = level.withColumn("final", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
    target = F.least(cap * F.col("source_size"), F.coalesce(F.col("weight") * F.col("final"), cap * F.col("source_size")))
    return level.select("source", "source_size", target.cast("double").alias("target"))


def balance(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-9, max_steps: int = 60) -> DataFrame:
    """Solves the dual: `cells` plus `rate`, the copies that a document of the cell gets on average.

    `cells` has a column per constraint and `size`, the tokens of its documents. `targets` has for each
    constraint's column a table of its groups (same column, `target`). A target of 0 gives rate 0.

    Each step takes every constraint in turn. Its groups share no tokens, so their part of the Hessian is
    diagonal, and the Newton step for a group with G tokens at present and target T is -(G - T) / G.
    """
    names = list(targets)
    for name in names:
        goal = targets[name].select(F.col(name).alias("_group"), F.col("target").alias(f"_target_{name}"))
        cells = cells.join(goal, F.col(name).eqNullSafe(F.col("_group")), "left").drop("_group")
    cells = cells.withColumn("_log", F.lit(0.0))
    for _ in range(max_steps):
        gap = F.lit(0.0)
        for name in names:
            now = F.sum(F.col("size") * F.exp("_log")).over(Window.partitionBy(name))
            cells = cells.withColumn("_now", now)
            off = F.when((F.col("_now") > 0) & (F.col(f"_target_{name}") > 0), (F.col("_now") - F.col(f"_target_{name}")) / F.col("_now"))
            # A step is at most 1, or a far too small start would overshoot.
            cells = cells.withColumn(f"_off_{name}", F.coalesce(off, F.lit(0.0)))
            cells = cells.withColumn("_log", F.col("_log") - F.greatest(F.col(f"_off_{name}"), F.lit(-1.0)))
            gap = F.greatest(gap, F.abs(f"_off_{name}")) if len(names) > 1 else F.abs(f"_off_{name}")
        cells = stored(cells, "mixing-step")
        if (cells.agg(F.max(gap)).first()[0] or 0.0) <= tolerance:
            break
    dead = F.lit(False)
    for name in names:
        dead = dead | (F.coalesce(F.col(f"_target_{name}"), F.lit(0.0)) <= 0)
    rate = F.when(dead, 0.0).otherwise(F.exp("_log"))
    return cells.withColumn("rate", rate).drop("_log", "_now", *[f"_{k}_{n}" for n in names for k in ("target", "off")])


def _copies_of_big(sizes: Column, target: Column, total: Column) -> Column:
    """Copies of a source's large documents, largest first, each as near to the remaining rate as the rest allows."""

    def step(state: Column, size: Column) -> Column:
        rest, left = state["total"] - size, state["target"]

        def miss(copies: int) -> Column:
            """How far the rest would have to go beyond 0 or MAX_COPIES, then how far this is from the rate."""
            over = F.greatest(copies * size - left, left - copies * size - MAX_COPIES * rest, F.lit(0.0))
            return F.struct(over.alias("over"), F.abs(left / state["total"] - copies).alias("off"), F.lit(copies).alias("copies"))

        best = F.array_min(F.array(*[miss(c) for c in range(MAX_COPIES + 1)]))["copies"]
        return F.struct(
            (left - best * size).alias("target"), rest.alias("total"), F.concat(state["copies"], F.array(best)).alias("copies")
        )

    start = F.struct(target.alias("target"), total.cast("double").alias("total"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(sizes, start, step)


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, size: Column | None = None) -> DataFrame:
    """`documents` plus `size`, `source_size`, `target`, `rate` and `copies` (0 to 2) of every document.

    Targets come from `share_targets`. A source has fewer than 1 / BIG documents above the share BIG of its
    tokens; their copies are decided first, one after the other. `balance` then gives the rate of all other
    documents for what is left of the target. Those are lined up by size, and one takes an extra copy
    wherever the running sum of rates passes a half, so a source ends within about BIG of its target.

    Null texts have size 0, and null sources are one source. Fully equal rows are interchangeable. An empty
    table gives an empty result. Input columns named like an added one get an underscore after their name.
    """
    size = count_words() if size is None else size
    kept = set_aside(documents, ("size", "source_size", "target", "rate", "copies"))
    rows = documents.select(F.struct(*kept).alias("row"), F.col("source").alias("source"), size.alias("size"), row_hash(documents).alias("place"))
    slim = stored(rows.select("source", "size", "place"), "mixing-sizes")

    def with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(share_targets(totals, weights, budget), "mixing-targets")

    is_big = F.col("size") > BIG * F.col("source_size")
    big = with_source(slim, targets).where(is_big).groupBy("source").agg(F.sort_array(F.collect_list(F.col("size").cast("double")), asc=False).alias("big"))
    sizes = F.coalesce(F.col("big"), F.array().cast("array<double>"))
    plan = with_source(targets, big, "left").withColumn("state", _copies_of_big(sizes, F.col("target"), F.col("source_size")))
    plan = stored(
        plan.select("source", "source_size", "target", F.col("state.copies").alias("big_copies"), F.col("state.total").alias("rest_size"), F.col("state.target").alias("rest_target")),
        "mixing-plan",
    )
    goal = F.greatest(F.least("rest_target", MAX_COPIES * F.col("rest_size")), F.lit(0.0))
    rates = balance(plan.select("source", F.col("rest_size").alias("size")), {"source": plan.select("source", goal.alias("target"))})
    plan = stored(with_source(plan.drop("rest_size", "rest_target"), rates.select("source", "rate")), "mixing-rates")

    # Documents line up by size class; a hot class is split by hash, so no task holds more than a small part of a source.
    kind = F.when(is_big, -1).otherwise(F.floor(8 * F.log2(F.col("size") + 1))).cast("int")
    part = F.when(is_big, 0).otherwise(F.pmod(F.col("place"), F.lit(PARTS))).cast("int")

    def lined_up(rows: DataFrame) -> DataFrame:
        return with_source(rows, plan).withColumns({"kind": kind, "part": part})

    counts = lined_up(slim).groupBy("source", "kind", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("kind", "part").rowsBetween(Window.unboundedPreceding, -1)
    small = F.col("kind") >= 0
    before = counts.where(small).select(
        F.col("source").alias("_source"), F.col("kind").alias("_kind"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    cell = F.col("source").eqNullSafe(F.col("_source")) & (F.col("kind") == F.col("_kind")) & (F.col("part") == F.col("_part"))
    rank = F.row_number().over(Window.partitionBy("source", "kind", "part").orderBy(F.desc("size"), "place"))
    whole = F.floor("rate")
    at = F.col("before") + F.col("rank")
    extra = F.floor((F.col("rate") - whole) * at + 0.5) - F.floor((F.col("rate") - whole) * (at - 1) + 0.5)
    copies = F.when(F.col("kind") < 0, F.element_at("big_copies", F.col("rank"))).otherwise(whole + extra).cast("int")
    return (
        lined_up(rows)
        .withColumn("rank", rank)
        .join(before, cell, "left")
        .select("row.*", "size", "source_size", "target", F.when(small, F.col("rate")).alias("rate"), copies.alias("copies"))
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its `copies` say."""
    return mixed.where(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")
