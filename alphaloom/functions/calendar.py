"""Expressions that label dates by sample (in or out) or calendar period."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    lit,
    month,
    when,
    year,
)

from alphaloom.conventions import IN_SAMPLE_END

SAMPLES = ("full", "in", "out")


def sample_label(cutoff: date = IN_SAMPLE_END, column: str = "date") -> Column:
    """Return 'in' for dates up to and including the cutoff, and 'out' for later dates."""
    return when(col(column) <= cutoff, "in").otherwise("out")


def explode_sample_labels(cutoff: date = IN_SAMPLE_END) -> Column:
    """Explode each row into two: one labelled 'in' or 'out', and one labelled 'full'."""
    return explode(array(sample_label(cutoff), lit("full")))


def month_label(column: str = "date") -> Column:
    return format_string("%04d-%02d", year(column), month(column))


def year_label(column: str = "date") -> Column:
    return format_string("%04d", year(column))


def date_array(dates: list[date]) -> Column:
    """Build an array literal of dates as one SQL expression, avoiding a JVM call per element."""
    literals = ", ".join(f"date'{day.isoformat()}'" for day in dates)
    return expr(f"array({literals})").cast("array<date>")
