"""Personalised PageRank over a host graph, propagating trust forward and distrust backward.

Trust follows TrustRank (Gyöngyi, Garcia-Molina and Pedersen, 2004): good hosts seldom link to bad
ones. Distrust uses the same random walk on reversed edges (Krishnan and Raj, 2006): hosts that link
to bad hosts are suspect. Both walks share a single join per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.reuse import materialize
from erario.operators.skew import ROWS_PER_SLICE, salted_join

DAMPING = 0.85
TOLERANCE = 1e-5

_NODE_KEYS = ["trusted", "host"]
_STEPS_PER_PASS = 4


def trust_scores(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    edges_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute `trust` and `distrust` scores for each `host` reachable from a seed.

    `edges` has `source` and `target` columns; `seeds` has `host` and a boolean `trusted`. Each seed
    contributes one unit of mass. A host retains 1 - `damping` of its incoming mass and distributes
    the rest evenly across its edges, so scores do not shrink as the graph or seed list grows.
    Iteration stops once the total remaining error is at most `tolerance`, regardless of seed count.

    Self-loops, rows with nulls and extra columns are ignored, and duplicate rows count once. With
    no edges, only the seeds are scored. With no seeds, the result is empty.
    """
    transitions = materialize(_build_transitions(edges, edges_per_slice), "host-moves")
    initial_scores = (
        seeds.select(_NODE_KEYS)
        .dropna()
        .distinct()
        .withColumn("score", F.lit(1 - damping))
    )
    hubs = (
        transitions.filter(F.col("slices") > 1).select(*_NODE_KEYS, "slices").distinct()
    )
    initial_scores = materialize(
        initial_scores.unionByName(hubs, allowMissingColumns=True), "host-seeds"
    )

    def sum_scores(scores: DataFrame) -> float:
        return scores.agg(F.sum("score")).first()[0] or 0.0

    scores, total_mass = initial_scores, sum_scores(initial_scores)
    error_bound = total_mass * damping / (1 - damping)
    decay = damping**_STEPS_PER_PASS
    while error_bound > tolerance:
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(scores, initial_scores, transitions, damping)
        scores = materialize(scores, "host-scores")
        previous_mass = total_mass
        total_mass = sum_scores(scores)
        # Scores never decrease, and each pass adds at most `decay` times the previous increase.
        error_bound = (total_mass - previous_mass) * decay / (1 - decay)

    masks = {"trust": F.col("trusted"), "distrust": ~F.col("trusted")}
    agg_exprs = (
        F.sum(F.col("score") * mask.cast("int")).alias(name)
        for name, mask in masks.items()
    )
    return scores.filter(F.col("score") > 0).groupBy("host").agg(*agg_exprs)


def _build_transitions(edges: DataFrame, edges_per_slice: int) -> DataFrame:
    """Build `host` to `next` transitions for both walks, salting hubs into slices to limit skew."""
    distinct_edges = (
        edges.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    both_directions = F.stack(
        F.lit(2), F.lit(True), "source", "target", F.lit(False), "target", "source"
    )
    transitions = distinct_edges.select(both_directions.alias(*_NODE_KEYS, "next"))
    num_slices = F.ceil(F.col("count") / edges_per_slice)
    return salted_join(
        transitions,
        transitions.groupBy(_NODE_KEYS).count(),
        _NODE_KEYS,
        edges_per_slice,
    ).select(
        *_NODE_KEYS,
        "next",
        (1 / F.col("count")).alias("share"),
        num_slices.alias("slices"),
        F.pmod(F.xxhash64("next"), num_slices).alias("slice"),
    )


def _propagate_scores(
    scores: DataFrame, initial_scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    slice_ids = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    contributions = (
        scores.select(*_NODE_KEYS, "score", slice_ids.alias("slice"))
        .join(transitions, [*_NODE_KEYS, "slice"])
        .select("trusted", "next", damping * F.col("score") * F.col("share"))
        .toDF(*_NODE_KEYS, "score")
    )
    return (
        initial_scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy(_NODE_KEYS)
        .agg(F.sum("score").alias("score"), F.max("slices").alias("slices"))
    )
