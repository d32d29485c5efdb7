"""Column expressions for records (structs of feature values).

Spark compares structs field by field: null equals null and sorts before all other values, while NaN
equals NaN and sorts after all other numbers. The library relies on these semantics for all record
equality and ordering.
"""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_field_paths(struct_col: str, field_names: Sequence[str]) -> list[str]:
    """Return dotted paths for selecting the given fields of `struct_col`."""
    return [f"{struct_col}.{name}" for name in field_names]


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs."""
    return F.concat_ws(
        ",",
        *(F.when(~left[name].eqNullSafe(right[name]), name) for name in field_names),
    )


def explode_features(
    names: Sequence[str], get_columns: Callable[[str], Sequence[Column]]
) -> Column:
    """Unpivot to one row per feature, with `feature_name` and the columns from `get_columns(name)`."""
    structs = (
        F.struct(F.lit(name).alias("feature_name"), *get_columns(name))
        for name in names
    )
    return F.inline(F.array(*structs))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator to prevent repeated evaluation.

    The optimizer inlines a column's expression into every filter that references it, which would
    parse a document once per check. A generator acts as an optimization barrier.
    """
    return F.explode_outer(F.array(value))


def json_literal(value: Any, data_type: str) -> Column:
    """Build a `data_type` literal from nested lists and dicts, parsed once by constant folding."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
