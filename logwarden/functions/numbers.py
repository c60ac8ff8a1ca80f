"""Numeric helpers shared by the reports."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 1e-9


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to 2 decimals, or null if ``total`` is 0.

    Integer division keeps half-up rounding exact, which floating-point division would not.
    """
    part, total = (
        F.col(value) if isinstance(value, str) else value for value in (part, total)
    )
    basis_points = F.call_function("div", part * 20_000 + total, total * 2)
    return F.when(total != 0, basis_points / 100)


def array_literal(values: Iterable, data_type: str) -> Column:
    """Build an array from a single literal, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def snap_to_zero(value: Column) -> Column:
    """Replace a non-negative value with 0 if it is below the floating-point tolerance."""
    return F.when(value < _EPSILON, 0.0).otherwise(value)
