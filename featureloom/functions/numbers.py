"""Null-safe arithmetic for rates and scores."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = F.col(col_name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def positive(col_name: str) -> Column:
    """Cast the column to double, returning null unless the value is finite and positive."""
    value = F.col(col_name).cast("double")
    return F.when((value > 0) & (value < math.inf), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, treating nulls as 0.

    Terms are added in the given order, so the result is bitwise reproducible. The weights
    are not normalised.
    """
    return reduce(
        operator.add,
        (null_to_zero(name) * float(weight) for name, weight in weights.items()),
    )
