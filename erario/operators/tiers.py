"""Mixed-grain aggregation: one table in which each tier of rows has its own grouping keys."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    """An aggregation level: rows matching `condition`, grouped by the dimensions in `keys`."""

    name: str
    condition: Column
    keys: Collection[str]


def tier_name(tiers: Sequence[Tier]) -> Column:
    """Return the name of the first tier that a row matches, or null if there is none."""
    return F.coalesce(*(F.when(tier.condition, tier.name) for tier in tiers))


def aggregate_by_tier(
    df: DataFrame,
    tiers: Sequence[Tier],
    dimensions: Mapping[str, Column],
    measures: Sequence[Column],
    tier_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate every tier at its own grain, using a single scan and a single shuffle.

    Each row is assigned to the first matching tier; unmatched rows are dropped. Dimensions that a
    tier does not use are null. The output has the `group_by` columns, which apply to every tier,
    then `tier_col` with the tier name, the dimensions and the measures.
    """
    used_by = {
        name: tuple(tier.name for tier in tiers if name in tier.keys)
        for name in dimensions
    }
    in_tiers = {
        names: F.col(tier_col).isin(list(names)) for names in set(used_by.values())
    }

    # Leave dimensions used by every tier unconditional, so filters on them push down to the scan.
    keys = {
        name: (
            expr
            if len(used_by[name]) == len(tiers)
            else F.when(in_tiers[used_by[name]], expr)
        )
        for name, expr in dimensions.items()
    }
    tagged = df.withColumn(tier_col, tier_name(tiers)).filter(F.isnotnull(tier_col))
    return tagged.withColumns(keys).groupBy(*group_by, tier_col, *keys).agg(*measures)
