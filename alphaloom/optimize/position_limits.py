"""Cash-neutral, beta-neutral weights with a limit on every position.

Dates that fit in one task run `price_search` locally, in batches. Larger dates run the same
iteration with Spark aggregations, one pass over their rows per step. In both plans, dates on which
Newton's method does not converge fall back to `price_bisection`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from alphaloom.conventions import (
    GAMMA,
    NEUTRALITY_CONSTRAINTS,
    PANEL_KEY,
    POSITION_LIMIT,
    Columns,
)
from alphaloom.errors import SettingError
from alphaloom.functions.numeric import sum_columns, clip, double_array
from alphaloom.optimize import price_search
from alphaloom.optimize.price_bisection import bisect_dual_prices
from alphaloom.optimize.problem import (
    centred_betas,
    validate_settings,
    filter_optimisable_rows,
    with_centred_beta,
)
from alphaloom.plans.batches import (
    VECTOR,
    extended,
    group_ids,
    map_groups,
    map_rows,
    schema_with,
    to_matrix,
    to_vectors,
)
from alphaloom.plans.groups import join_group_stats, split_skewed_groups, wide_groups
from alphaloom.plans.workspace import materialize
from alphaloom.sources.tables import BOOLEAN, DOUBLE

NEWTON_STEPS = 200

# Maximum net weight and net beta after bisection, as a fraction of the position limit.
_RESIDUAL_TOLERANCE = 1e-6


def position_limited_weights(
    signal: DataFrame,
    gamma: float = GAMMA,
    limit: float = POSITION_LIMIT,
    newton_steps: int = NEWTON_STEPS,
    by: Columns = (),
) -> DataFrame:
    """Return the optimal `weight` within [-limit, limit] and a per-date `converged` flag.

    `newton_steps` only controls when the solver falls back to the slower bisection. A date fails to
    converge only on numeric overflow.
    """
    validate_settings(gamma)
    if not limit > 0:
        raise SettingError(f"limit must be positive, not {limit}")
    keys = [*by, "date"]
    rows = filter_optimisable_rows(signal, NEUTRALITY_CONSTRAINTS).select(
        *by,
        *PANEL_KEY,
        "alpha",
        col("predicted_beta").alias("beta"),
        (col("precision") / gamma).alias("appetite"),
    )
    skewed_groups = wide_groups(rows, keys)
    if skewed_groups is None:
        return _solve_local(rows, keys, limit, newton_steps)
    regular_rows, skewed_rows = split_skewed_groups(rows, skewed_groups, keys)
    skewed_weights = _solve_distributed(skewed_rows, keys, limit, newton_steps)
    return _solve_local(regular_rows, keys, limit, newton_steps).unionByName(
        skewed_weights
    )


def _solve_local(
    rows: DataFrame, keys: list[str], limit: float, n_steps: int
) -> DataFrame:
    key_cols = [*keys, "barrid"]

    def solve_batch(table: pa.Table, starts: np.ndarray) -> pa.Table:
        group = group_ids(starts, len(table))
        betas = centred_betas(np.asarray(table["beta"]), starts)
        inputs = np.stack([table["alpha"], betas, table["appetite"]])
        weights, converged = _newton(inputs, group, limit, n_steps)
        if len(pending := np.flatnonzero(~converged)):
            weights[pending], converged[pending] = _bisect(
                inputs[:, pending], group[pending], limit
            )
        return extended(table.select(key_cols), weight=weights, converged=converged)

    return map_groups(
        rows,
        keys,
        solve_batch,
        schema_with(rows, key_cols, weight=DOUBLE, converged=BOOLEAN),
    )


def _newton(
    inputs: np.ndarray, group: np.ndarray, limit: float, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    state = np.tile(price_search.INITIAL_STATE, (group[-1] + 1, 1))
    converged = np.zeros(len(state), dtype=bool)
    weights = np.zeros(len(group))
    for _ in range(n_steps):
        pending_groups = np.flatnonzero(~converged)
        pending_rows = np.flatnonzero(~converged[group])
        if not len(pending_groups):
            break
        alpha, beta, scaled_precision = inputs[:, pending_rows]
        cash_price, beta_price = state[group[pending_rows], :2].T
        net_alpha = alpha - cash_price - beta_price * beta
        weights[pending_rows] = weight = np.clip(
            scaled_precision * net_alpha, -limit, limit
        )
        clipped = np.abs(weight) >= limit
        free_curvature = np.where(clipped, 0.0, scaled_precision)
        bound_curvature = limit / np.where(clipped, np.abs(net_alpha), np.inf)
        terms = np.stack(
            price_search.terms(
                weight,
                net_alpha,
                beta,
                scaled_precision,
                free_curvature,
                bound_curvature,
            )
        )
        sums = np.add.reduceat(
            terms, np.searchsorted(group[pending_rows], pending_groups), axis=1
        )
        step_result = price_search.step(state[pending_groups], sums.T, limit)
        state[pending_groups], converged[pending_groups] = step_result
    return weights, converged[group]


def _bisect(
    inputs: np.ndarray, group: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    alpha, beta, scaled_precision = inputs
    _, starts, group = np.unique(group, return_index=True, return_inverse=True)

    def weights_at(cash_price: np.ndarray, beta_price: np.ndarray) -> np.ndarray:
        return np.clip(
            scaled_precision * (alpha - beta_price[group] * beta - cash_price[group]),
            -limit,
            limit,
        )

    def residuals(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat([weights, weights * beta], starts, axis=1)

    max_abs_alpha = np.maximum.reduceat(np.abs(alpha), starts)
    corners = bisect_dual_prices(
        lambda *prices: residuals(weights_at(*prices)), max_abs_alpha, limit
    )
    weights = sum(
        coef[group] * weights_at(cash_price, beta_price)
        for cash_price, beta_price, coef in corners
    )
    converged = np.abs(residuals(weights)).max(axis=0) <= _RESIDUAL_TOLERANCE * limit
    return np.clip(weights, -limit, limit), converged[group]


def _solve_distributed(
    rows: DataFrame, keys: list[str], limit: float, n_steps: int
) -> DataFrame:
    rows = materialize(with_centred_beta(rows, keys), "wide-dates")
    beta = col("beta")
    scaled_precision = col("appetite")
    state = col("state")
    net_alpha = col("alpha") - state[0] - state[1] * beta
    weight = clip(scaled_precision * net_alpha, limit)
    clipped = F.abs(weight) >= limit
    free_curvature = when(clipped, 0.0).otherwise(scaled_precision)
    bound_curvature = when(clipped, try_divide(lit(limit), F.abs(net_alpha))).otherwise(
        0.0
    )
    sums = array(
        *map(
            F.sum,
            price_search.terms(
                weight,
                net_alpha,
                beta,
                scaled_precision,
                free_curvature,
                bound_curvature,
            ),
        )
    )

    def update_states(batch: pa.RecordBatch) -> dict:
        next_state, converged = price_search.step(
            to_matrix(batch["state"]), to_matrix(batch["sums"]), limit
        )
        return {"state": to_vectors(next_state), "converged": converged}

    initial_state = {
        "state": double_array(price_search.INITIAL_STATE),
        "converged": lit(False),
    }
    states = rows.select(*keys).distinct().withColumns(initial_state)
    for _ in range(n_steps):
        pending = states.filter(~col("converged"))
        if pending.isEmpty():
            break
        aggregated = (
            join_group_stats(rows, pending, keys, "inner")
            .groupBy(*keys)
            .agg(sums.alias("sums"))
        )
        aggregated = join_group_stats(pending, aggregated, keys)
        updated = map_rows(
            aggregated, keys, update_states, state=VECTOR, converged=BOOLEAN
        )
        states = materialize(
            states.filter("converged").unionByName(updated), "searches"
        )

    solved = join_group_stats(rows, states.filter("converged"), keys, "inner")
    solved = solved.select(*keys, "barrid", weight.alias("weight"), "converged")
    unconverged = states.filter(~col("converged")).select(*keys).toArrow()
    return (
        solved.unionByName(_bisect_distributed(rows, unconverged, limit))
        if len(unconverged)
        else solved
    )


def _bisect_distributed(rows: DataFrame, dates: pa.Table, limit: float) -> DataFrame:
    """Run `_bisect` with Spark aggregations. Each date is too large for a task, so there are few."""
    keys = dates.column_names
    indexed_dates = rows.sparkSession.createDataFrame(
        extended(dates, number=np.arange(len(dates)))
    )
    rows = materialize(
        join_group_stats(rows, broadcast(indexed_dates), keys, "inner"),
        "unsettled-dates",
    )

    def lookup(values: np.ndarray) -> Column:
        return double_array(np.nan_to_num(values))[col("number")]

    def weights_at(cash_price: np.ndarray, beta_price: np.ndarray) -> Column:
        net_alpha = col("alpha") - lookup(beta_price) * col("beta") - lookup(cash_price)
        return clip(col("appetite") * net_alpha, limit)

    def residuals(weight: Column) -> list[Column]:
        return [F.sum(weight), F.sum(weight * col("beta"))]

    def collect_by_date(*aggregates: Column) -> np.ndarray:
        table = (
            rows.groupBy("number").agg(array(*aggregates).alias("figures")).toArrow()
        )
        return to_matrix(table.sort_by("number")["figures"]).T

    (max_abs_alpha,) = collect_by_date(F.max(F.abs("alpha")))
    corners = bisect_dual_prices(
        lambda *prices: collect_by_date(*residuals(weights_at(*prices))),
        max_abs_alpha,
        limit,
    )
    weight = sum_columns(
        lookup(coef) * weights_at(cash_price, beta_price)
        for cash_price, beta_price, coef in corners
    )
    weighted = rows.withColumn("weight", weight).withColumn(
        "weight", clip("weight", limit)
    )
    is_neutral = (
        greatest(*map(F.abs, residuals(col("weight")))) <= _RESIDUAL_TOLERANCE * limit
    )
    has_no_nulls = count("weight") == count("*")
    status = weighted.groupBy("number").agg(
        (has_no_nulls & is_neutral).alias("converged")
    )
    with_status = weighted.join(broadcast(status), "number")
    return with_status.select(*keys, "barrid", "weight", "converged")
