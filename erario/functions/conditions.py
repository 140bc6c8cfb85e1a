"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. True if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. False if there are none."""
    return reduce(or_, conditions, F.lit(False))


def explode_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Explode each row into one row per matching condition, containing that condition's name."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.explode(F.array_remove(F.array(*names), ""))
