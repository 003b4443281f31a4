"""What all optimisers share: their settings and the rows they can use."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from alphaloom.conventions import NEUTRALITY_CONSTRAINTS, ZERO_BETA, Columns
from alphaloom.errors import SettingError
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.batches import group_ids
from alphaloom.plans.groups import with_aggregates

# Betas this close together, relative to their size, make beta neutrality redundant.
EQUAL_BETA_TOLERANCE = 1e-10


def validate_settings(gamma: float, constraints: Columns = ()) -> None:
    """Stop on a risk aversion that is not positive or on an unknown constraint."""
    if not gamma > 0:
        raise SettingError(f"gamma must be positive, not {gamma}")
    if unknown := [name for name in constraints if name not in NEUTRALITY_CONSTRAINTS]:
        raise SettingError(
            f"unknown constraints {unknown}; choose from {', '.join(NEUTRALITY_CONSTRAINTS)}"
        )


def input_columns(constraints: Columns = ()) -> list[str]:
    """The signal columns that a problem needs."""
    return [
        "alpha",
        "specific_risk",
        *(["predicted_beta"] if ZERO_BETA in constraints else []),
    ]


def filter_optimisable_rows(signal: DataFrame, constraints: Columns = ()) -> DataFrame:
    """The rows with all inputs and a positive risk, and their `precision`: one over variance."""
    risk = col("specific_risk")
    usable = drop_missing(signal, *input_columns(constraints)).filter(risk > 0)
    return usable.withColumn("precision", try_divide(lit(1.0), risk * risk))


def centred_betas(betas: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The betas of each date shifted and stretched to span [-1, 1]; all 0 if they are equal.

    Under cash neutrality that states the same constraint, and keeps it sharp when betas are close.
    """
    group = group_ids(starts, len(betas))
    least, greatest = (
        end.reduceat(betas, starts)[group] for end in (np.minimum, np.maximum)
    )
    span = np.where(
        greatest - least > EQUAL_BETA_TOLERANCE * np.abs(greatest),
        greatest - least,
        np.inf,
    )
    return ((betas - least) + (betas - greatest)) / span


def with_centred_beta(rows: DataFrame, keys: Columns) -> DataFrame:
    """Replace `beta` by its `centred_betas`, for dates of any width."""
    extremes = {"_least": F.min("beta"), "_greatest": F.max("beta")}
    beta, least, greatest = map(col, ["beta", *extremes])
    centred = ((beta - least) + (beta - greatest)) / (greatest - least)
    centred = when(
        greatest - least > EQUAL_BETA_TOLERANCE * F.abs(greatest), centred
    ).otherwise(0.0)
    return (
        with_aggregates(rows, keys, extremes)
        .withColumn("beta", centred)
        .drop(*extremes)
    )


def unconverged_dates(weights: DataFrame, by: Columns = ()) -> DataFrame:
    """The dates on which a search has not `converged`, with the net weight that it ended on."""
    failed = weights.filter(~col("converged")).groupBy(*by, "date")
    return failed.agg(
        count("*").alias("n_securities"), F.sum("weight").alias("net_weight")
    )
