"""Row-level arithmetic. Missing or undefined values are always represented as null."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, when

# Values are split into multiples of these units, 40 bits apart, so that thousands of parts can be
# summed in a double without rounding error.
_EXACT_UNITS = (2.0**20, 2.0**-20, 2.0**-60)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def clip(value: Column | str, limit: float) -> Column:
    """Clip the value to [-limit, limit]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(value < -limit, -limit).when(value > limit, limit).otherwise(value)


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def split_for_exact_sum(value: Column) -> list[Column]:
    """Split the value into additive parts whose running totals have no rounding error."""
    parts = []
    for unit in _EXACT_UNITS:
        parts.append(rint(value * (1 / unit)) * unit)
        value = value - parts[-1]
    return parts


def all_not_null(*columns: str) -> Column:
    """Check that all of the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled so that Spark can compile it.

    The first term is a higher-order function, which excludes the expression from whole-stage
    codegen. Otherwise a long sum would generate a method too large for the JVM to JIT-compile and
    run ten times slower.
    """
    zero = "aggregate(array(), 0d, (so_far, item) -> so_far)"
    terms = [zero, *(f"{left}[{i}] * {right}[{i}]" for i in range(length))]
    # Nest the terms in groups so that thousands of them do not overflow the planner's stack.
    while len(terms) > 1:
        terms = [f"({' + '.join(group)})" for group in batched(terms, 16)]
    return expr(terms[0])


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one expression, avoiding per-element JVM calls."""
    literals = ", ".join(f"{float(value)!r}d" for value in values)
    return expr(f"array({literals})").cast("array<double>")
