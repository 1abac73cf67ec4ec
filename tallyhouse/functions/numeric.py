"""Finite-value checks, and mean and variance aggregates that are exact for constant columns."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the expressions in a mapping, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested value. It is serialized as JSON, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def mean(value: Column | str) -> Column:
    """Return the mean. It is exact for constant input, which a floating-point sum does not guarantee."""
    return F.when(F.min(value) == F.max(value), F.min(value).cast("double")).otherwise(
        F.avg(value)
    )


def population_variance(value: Column | str) -> Column:
    """Return the population variance (divisor n), exactly 0 for constant input."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def sample_variance(value: Column | str) -> Column:
    """Return the sample variance (divisor n - 1), exactly 0 for constant input and null for fewer than two values."""
    return population_variance(value) * F.try_divide(F.count(value), F.count(value) - 1)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate the polynomial with the given coefficients, constant term first, at ``x``.

    Uses ``aggregate`` because unrolling several polynomials makes the generated code too large for the JVM to compile.
    """
    descending_coeffs = F.lit(
        [float(coefficient) for coefficient in reversed(coefficients)]
    )
    return F.aggregate(
        descending_coeffs, F.lit(0.0), lambda acc, coefficient: acc * x + coefficient
    )
