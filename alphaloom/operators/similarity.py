"""Pairwise signal correlations and clustering of near-duplicate signals.

Avoids a self-join: each block of a date's securities is pivoted into a securities-by-signals
matrix, and four matrix products give the co-moments of all signal pairs at once. Only those
co-moments are shuffled and merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    sqrt,
    stack,
    try_divide,
)

from alphaloom.functions.numeric import or_zero
from alphaloom.functions.windows import group_window
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.batches import (
    codes,
    extended,
    group_ids,
    map_groups,
    group_start_indices,
    schema_with,
    spans,
)
from alphaloom.plans.components import connected_components
from alphaloom.plans.groups import (
    join_group_stats,
    merge_summaries,
    wide_groups,
    with_block_id,
)
from alphaloom.plans.workspace import materialize
from alphaloom.sources.tables import LONG, STRING, double_types

_PAIR_COLS = ("signal_a", "signal_b")
_MOMENT_COLS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")
_SECURITIES_PER_BATCH = 4096

# Variation below this fraction of the values' magnitude is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-13


def signal_correlations(signals: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return the date count, shared security-day count and mean daily correlation per signal pair.

    signal_a sorts before signal_b. A date is included if both signals have alphas for at least
    `min_shared` of the same securities, and neither is constant over those securities.
    """
    return _mean_correlations(_daily_moments(signals), min_shared)


def signal_families(
    signals: DataFrame,
    min_correlation: float = 0.5,
    min_dates: int = 20,
    min_overlap: float = 0.5,
    min_shared: int = 5,
) -> DataFrame:
    """Assign each signal to a `family` of near-duplicates and count its direct links.

    Two signals are linked if the absolute value of their mean correlation is at least
    `min_correlation` over at least `min_dates` dates on which they share at least `min_overlap` of
    each one's securities. A family is a connected component, named after its first member.
    """
    # A signal's largest `n_shared` comes from its pair with itself, and equals its breadth.
    max_breadth = greatest(
        *(F.max("n_shared").over(group_window([side, "date"])) for side in _PAIR_COLS)
    )
    overlapping = (
        _daily_moments(signals)
        .withColumn("overlaps", col("n_shared") >= min_overlap * max_breadth)
        .filter("overlaps")
    )
    pairs = _mean_correlations(overlapping, min_shared)
    is_linked = (col("n_dates") >= min_dates) & (
        F.abs("mean_correlation") >= min_correlation
    )
    symmetric_edges = stack(lit(2), *_PAIR_COLS, *reversed(_PAIR_COLS)).alias(
        "node", "neighbour"
    )
    edges = materialize(pairs.filter(is_linked).select(symmetric_edges), "links")

    nodes = signals.select(col("signal_name").alias("node")).distinct()
    degrees = edges.groupBy("node").agg(count("*").alias("n_links"))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(count("*").alias("family_size"))
    return merge_summaries(
        [nodes, degrees, join_group_stats(components, sizes, ["component"])], ["node"]
    ).select(
        col("node").alias("signal_name"),
        coalesce("component", "node").alias("family"),
        coalesce("family_size", lit(1)).alias("family_size"),
        or_zero("n_links").alias("n_links"),
    )


def _daily_moments(signals: DataFrame) -> DataFrame:
    """Compute `n_shared` and `_MOMENT_COLS` per date and sorted pair, including self-pairs."""
    alphas = drop_missing(signals, "alpha").select(
        "date", "barrid", "signal_name", "alpha"
    )
    large_groups = wide_groups(alphas, ["date"])
    schema = schema_with(
        alphas,
        ["date"],
        signal_a=STRING,
        signal_b=STRING,
        n_shared=LONG,
        **double_types(*_MOMENT_COLS),
    )
    moments = map_groups(
        with_block_id(alphas, large_groups),
        ["date"],
        _co_moments,
        schema,
        order=["barrid"],
    )
    return moments if large_groups is None else _merge_block_moments(moments)


def _mean_correlations(moments: DataFrame, min_shared: int) -> DataFrame:
    def has_variance(side: str) -> Column:
        noise_floor = col("n_shared") * F.pow(_NOISE_TOLERANCE * col(f"mean_{side}"), 2)
        return col(f"squares_{side}") > noise_floor

    correlation = try_divide("products", sqrt("squares_a") * sqrt("squares_b"))
    return (
        moments.filter(
            (col("signal_a") != col("signal_b")) & (col("n_shared") >= min_shared)
        )
        .filter(has_variance("a") & has_variance("b"))
        .groupBy(*_PAIR_COLS)
        .agg(
            count("*").alias("n_dates"),
            F.sum("n_shared").alias("n_shared"),
            avg(correlation).alias("mean_correlation"),
        )
    )


def _merge_block_moments(moments: DataFrame) -> DataFrame:
    """Merge each date's block moments by adding the within-block and between-block terms."""
    keys, n = ["date", *_PAIR_COLS], col("n_shared")
    pair_window = group_window(keys)
    pooled_means = {
        f"overall_{side}": F.sum(n * col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    delta_a, delta_b = (col(f"mean_{side}") - col(f"overall_{side}") for side in "ab")
    return (
        moments.withColumns(pooled_means)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_shared"),
            first("overall_a").alias("mean_a"),
            first("overall_b").alias("mean_b"),
            F.sum(col("squares_a") + n * delta_a * delta_a).alias("squares_a"),
            F.sum(col("squares_b") + n * delta_b * delta_b).alias("squares_b"),
            F.sum(col("products") + n * delta_a * delta_b).alias("products"),
        )
    )


def _co_moments(table: pa.Table, starts: np.ndarray) -> pa.Table:
    return pa.concat_tables(
        _block_moments(table[span]) for span in spans(starts, len(table))
    )


def _block_moments(block: pa.Table) -> pa.Table:
    """Compute the centred moments of each signal pair over its shared securities in one block."""
    signal_idx, names = codes(block["signal_name"])
    alpha = np.asarray(block["alpha"])
    # Shift each signal by its median to keep the sums of squares well conditioned.
    counts = np.bincount(signal_idx)
    medians = alpha[
        np.lexsort((alpha, signal_idx))[np.cumsum(counts) - (counts + 1) // 2]
    ]
    shifted = alpha - medians[signal_idx]

    security_starts = group_start_indices(block, ["barrid"])
    security_idx = group_ids(security_starts, len(block))
    n_shared, sums, squares, products = np.zeros((4, len(names), len(names)))
    for span in spans(security_starts[::_SECURITIES_PER_BATCH], len(block)):
        row_idx = security_idx[span] - security_idx[span.start]
        mask, values = np.zeros((2, row_idx[-1] + 1, len(names)))
        mask[row_idx, signal_idx[span]], values[row_idx, signal_idx[span]] = (
            1.0,
            shifted[span],
        )
        n_shared += mask.T @ mask
        sums += values.T @ mask
        squares += (values * values).T @ mask
        products += values.T @ values

    means = sums / np.maximum(n_shared, 1)
    centred_squares = squares - sums * means
    centred_squares[centred_squares <= _NOISE_TOLERANCE * squares] = 0.0
    a, b = np.nonzero(np.triu(n_shared))
    return extended(
        block.select(["date"]).take(np.zeros(len(a), dtype=int)),
        signal_a=names.take(a),
        signal_b=names.take(b),
        n_shared=n_shared[a, b].astype(np.int64),
        mean_a=medians[a] + means[a, b],
        mean_b=medians[b] + means[b, a],
        squares_a=centred_squares[a, b],
        squares_b=centred_squares[b, a],
        products=products[a, b] - sums[a, b] * means[b, a],
    )
