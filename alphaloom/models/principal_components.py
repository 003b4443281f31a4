"""Statistical risk factors: the leading singular vectors of the return panel.

The panel R is a dates-by-securities matrix with few dates and any number of securities, so the
solver works in the date dimension. Spark multiplies a block of date vectors by RR', summing over
securities in parallel, and the small product is refined by subspace iteration (Halko, Martinsson
and Tropp 2011) until the residuals are small. A block that spans all dates converges in one pass.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    posexplode,
    struct,
    when,
)

from alphaloom.functions.numeric import double_array
from alphaloom.operators.exposures import distinct_dates
from alphaloom.operators.panel import clipped_returns
from alphaloom.plans.batches import (
    VECTOR,
    extended,
    schema_with,
    to_matrix,
    to_vectors,
    vector_sum,
)
from alphaloom.plans.groups import join_group_stats
from alphaloom.plans.workspace import materialize

# Approximate limit on the elements in the block of date vectors, which is sent to every task.
BLOCK_CELLS = 2**20

_SECURITIES_PER_PRODUCT = 512
_EIGENVALUE_TOLERANCE = 1e-12

# Convergence criteria. Every component's residual, relative to its eigenvalue, must be within the
# required tolerance `_PROMISED`. Iteration then continues towards the target tolerance `_WANTED`
# as long as each pass reduces the residual to at most `_PROGRESS` times its previous value.
_PROMISED, _WANTED, _PROGRESS = 5e-4, 1e-7, 0.97


def statistical_risk_factors(
    assets: DataFrame, n_components: int = 3, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Compute each security's `loading` on the top components of the demeaned, clipped returns.

    Each component's loadings have unit norm, and the largest in magnitude is positive. Missing
    returns are imputed with the security's mean. The component count is capped at the panel's rank.
    """
    # One row per security, with at most one entry per date.
    history = collect_list(struct("date", "return")).alias("history")
    histories = materialize(
        clipped_returns(assets).groupBy("barrid").agg(history), "histories"
    )
    dates_df = histories.select(explode("history.date").alias("date"))
    dates = np.array(distinct_dates(dates_df), dtype="datetime64[D]")

    eigenvalues, eigenvectors, trace = _top_eigenpairs(
        histories, dates, n_components, block_cells
    )
    singular_values = np.sqrt(eigenvalues)
    loadings = materialize(
        _compute_loadings(histories, dates, eigenvectors / singular_values), "loadings"
    )

    needs_sign_flip = F.max("loading") < -F.min("loading")
    signs = loadings.groupBy("index").agg(
        when(needs_sign_flip, -1).otherwise(1).alias("sign")
    )
    return join_group_stats(loadings, signs, ["index"]).select(
        (col("index") + 1).alias("component"),
        "barrid",
        (col("sign") * col("loading")).alias("loading"),
        get(double_array(singular_values), "index").alias("singular_value"),
        get(double_array(eigenvalues / trace), "index").alias("variance_share"),
    )


def _top_eigenpairs(
    histories: DataFrame, dates: np.ndarray, n_components: int, block_cells: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the largest positive eigenvalues of RR', their eigenvectors, and the trace of RR'."""
    if not len(dates):
        return np.zeros(0), np.zeros((0, 0)), 0.0
    block_width = min(len(dates), max(block_cells // len(dates), 2 * n_components))
    product = np.random.default_rng(0).standard_normal((len(dates), block_width))
    residual = math.inf
    while True:
        block = np.linalg.qr(product)[0]
        product, trace = _multiply_gram(histories, dates, block)
        eigenvalues, rotation = np.linalg.eigh(block.T @ product)
        top_indices = np.flatnonzero(eigenvalues > _EIGENVALUE_TOLERANCE * trace)[::-1][
            :n_components
        ]
        eigenvalues = eigenvalues[top_indices]
        rotation = rotation[:, top_indices]
        eigenvectors = block @ rotation
        residual_norms = np.linalg.norm(
            product @ rotation - eigenvectors * eigenvalues, axis=0
        )
        prev_residual = residual
        residual = np.max(residual_norms / eigenvalues, initial=0)
        has_stalled = _PROGRESS * prev_residual < residual <= _PROMISED
        if block_width == len(dates) or residual <= _WANTED or has_stalled:
            return eigenvalues, eigenvectors, trace


def _multiply_gram(
    histories: DataFrame, dates: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return RR' multiplied by `block`, and the sum of R's squared entries."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(block)
        sum_squares = np.zeros(len(dates))
        for _, panel in _iter_dense_panels(batches, dates):
            product += panel.T @ (panel @ block)
            sum_squares += (panel * panel).sum(axis=0)
        yield pa.record_batch(
            {
                "day": np.arange(len(dates)),
                "product": to_vectors(product),
                "squares": sum_squares,
            }
        )

    totals = (
        histories.mapInArrow(
            aggregate_partition, "day long, product array<double>, squares double"
        )
        .groupBy("day")
        .agg(vector_sum("product").alias("product"), F.sum("squares").alias("squares"))
        .toArrow()
        .sort_by("day")
    )
    return to_matrix(totals["product"]), pc.sum(totals["squares"]).as_py()


def _compute_loadings(
    histories: DataFrame, dates: np.ndarray, projection: np.ndarray
) -> DataFrame:
    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for securities, panel in _iter_dense_panels(batches, dates):
            yield from extended(
                securities, loadings=to_vectors(panel @ projection)
            ).to_batches()

    projected = histories.mapInArrow(
        project, schema_with(histories, ["barrid"], loadings=VECTOR)
    )
    return projected.select("barrid", posexplode("loadings").alias("index", "loading"))


def _iter_dense_panels(
    batches: Iterable[pa.RecordBatch], dates: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of securities with their demeaned returns as a securities-by-dates matrix."""
    for batch in batches:
        for start in range(0, len(batch), _SECURITIES_PER_PRODUCT):
            chunk = batch.slice(start, _SECURITIES_PER_PRODUCT)
            lengths = np.asarray(pc.list_value_length(chunk["history"]))
            return_dates, returns = map(
                np.asarray, pc.list_flatten(chunk["history"]).flatten()
            )
            row_indices = np.repeat(np.arange(len(chunk)), lengths)
            # Subtract each security's first return so that a constant series demeans to exactly 0.
            returns = returns - returns[np.cumsum(lengths) - lengths][row_indices]
            means = np.bincount(row_indices, returns) / lengths
            panel = np.zeros((len(chunk), len(dates)))
            panel[row_indices, np.searchsorted(dates, return_dates)] = (
                returns - means[row_indices]
            )
            yield chunk.select(["barrid"]), panel
