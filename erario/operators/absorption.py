"""Compute exact Markov chain absorption probabilities from transition counts by state elimination.

A state is eliminated by redirecting its incoming transitions to its successors. Each iteration
eliminates an independent set of states, until every transition is terminal. Self-loops only delay
absorption, so they are dropped and the other transitions renormalized. Avoiding subtraction keeps
even slowly absorbing chains numerically stable (Grassmann, Taksar and Heyman, 1985).
"""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.control import create_small_table
from erario.operators.reuse import materialize


def absorption_probabilities(
    transition_counts: DataFrame, absorbing_states: Mapping[str, str]
) -> DataFrame:
    """Return the absorption probabilities of each `state` that can reach an absorbing state.

    `transition_counts` has a `count` per `origin` and `target`, and `absorbing_states` maps output
    column names to states. A state's transition probabilities are proportional to its counts.
    """
    outgoing = transition_counts.filter(
        ~F.col("origin").isin(*absorbing_states.values())
    )
    transitions = _normalize_transitions(
        outgoing.select("origin", "target", F.col("count").alias("odds"))
    )
    for seed in count():
        pivots = materialize(_select_pivot_states(transitions, seed), "pivots")
        if pivots.isEmpty():
            break
        transitions = _normalize_transitions(_eliminate_states(transitions, pivots))

    # Keep rounding error from pushing the sum of the probabilities above 1.
    total = F.greatest(F.sum("odds"), F.lit(1.0))
    probabilities = (
        F.sum(F.col("odds") * (F.col("target") == state).cast("int"))
        for state in absorbing_states.values()
    )
    by_origin = transitions.filter(
        F.col("target").isin(*absorbing_states.values())
    ).groupBy("origin")
    schema = ", ".join(
        ["state string", *(f"{name} double" for name in absorbing_states)]
    )
    absorbing_rows = [
        (state, *(float(state == other) for other in absorbing_states.values()))
        for state in absorbing_states.values()
    ]
    absorbing_df = create_small_table(
        transition_counts.sparkSession, absorbing_rows, schema
    )
    return absorbing_df.union(
        by_origin.agg(*(probability / total for probability in probabilities))
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, merge duplicates, scale weights to sum to 1 per origin and materialize."""
    grouped = transitions.filter(F.col("origin") != F.col("target")).groupBy(
        "origin", "target"
    )
    weights = grouped.agg(F.sum("odds").alias("odds"))
    origin_totals = weights.groupBy("origin").agg(F.sum("odds").alias("leaving"))
    probability = F.try_divide("odds", "leaving").alias("odds")
    return materialize(
        weights.join(origin_totals, "origin").select("origin", "target", probability),
        "steps",
    )


def _select_pivot_states(transitions: DataFrame, seed: int) -> DataFrame:
    """Select the intermediate states that are cheaper to eliminate than their neighbours."""
    endpoints = F.stack(F.lit(2), "origin", F.lit(True), "target", F.lit(False))
    path_count = F.count_if("leaves") * F.count_if(~F.col("leaves"))
    rank = F.struct(
        path_count.alias("paths"), F.xxhash64("state", F.lit(seed)), "state"
    )
    candidates = (
        transitions.select(endpoints.alias("state", "leaves"))
        .groupBy("state")
        .agg(rank.alias("rank"))
        .filter(F.col("rank.paths") > 0)
    )
    deferred = (
        transitions.join(candidates.toDF("origin", "origin_rank"), "origin")
        .join(candidates.toDF("target", "target_rank"), "target")
        .select(F.greatest("origin_rank", "target_rank")["state"].alias("state"))
    )
    return candidates.select("state").join(deferred, "state", "anti")


def _eliminate_states(transitions: DataFrame, pivots: DataFrame) -> DataFrame:
    """Redirect transitions into a pivot to its successors, multiplying the probabilities."""
    outgoing = transitions.toDF("target", "exit", "exit_odds").join(
        pivots.toDF("target"), "target", "semi"
    )
    return transitions.join(outgoing, "target", "left").select(
        "origin",
        F.coalesce("exit", "target").alias("target"),
        (F.col("odds") * F.coalesce("exit_odds", F.lit(1.0))).alias("odds"),
    )
