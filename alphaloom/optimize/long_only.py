"""Long-only, fully invested portfolios that tilt a benchmark under a factor risk model.

The active weights a = weight - benchmark maximise alpha'a - gamma/2 * a'Sa, subject to zero net
active weight, zero active beta and non-negative portfolio weights.

The solver is a primal-dual interior-point method. Each weight has a dual variable (the `price`
column), the Lagrange multiplier of its non-negativity constraint. Both stay positive while their
product is driven to 0. The solver starts at the benchmark and every iterate is feasible. Each Newton
step is a neutral mean-variance problem with modified risks and alphas, so `factor_risk` solves it:
within one task, or across blocks if the date is too large for a task.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    first,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from alphaloom.conventions import GAMMA, NEUTRALITY_CONSTRAINTS, PANEL_KEY, Columns
from alphaloom.operators.benchmark import with_cap_weight
from alphaloom.optimize.factor_risk import FactorProblem, RiskModel, WholeDates
from alphaloom.optimize.problem import validate_settings, filter_optimisable_rows
from alphaloom.plans.batches import group_ids
from alphaloom.plans.groups import join_group_stats, union_by_name, with_aggregates
from alphaloom.plans.workspace import materialize, save, temporary_path
from alphaloom.sources.tables import BOOLEAN, double_types

MAX_STEPS = 500

# Iteration stops when the total weight error is within _TOLERANCE. A date has converged only if
# rounding drift in net weight and net beta is also within _CONSTRAINT_TOLERANCE.
_TOLERANCE = 1e-10
_CONSTRAINT_TOLERANCE = 1e-9

# Maximum step length, as a fraction of the distance to the nearest bound.
_STEP_DAMPING = 0.99


def long_only_weights(
    signal: DataFrame,
    risk: RiskModel,
    gamma: float = GAMMA,
    max_steps: int = MAX_STEPS,
    by: Columns = (),
) -> DataFrame:
    """Compute long-only weights for the optimisable rows with a positive `cap`.

    Returns `benchmark_weight`, `weight`, `active_weight` and `converged`. A date typically takes a
    few dozen iterations. It may fail to converge if the risk model is not positive definite, in
    which case its weights must not be used.
    """
    validate_settings(gamma)
    problem = FactorProblem(risk, NEUTRALITY_CONSTRAINTS, by)
    key_cols = [*by, *PANEL_KEY]
    output_fields = {**double_types("benchmark_weight", "weight"), "converged": BOOLEAN}
    rows = filter_optimisable_rows(
        signal.filter(col("cap") > 0), NEUTRALITY_CONSTRAINTS
    ).select(
        *key_cols,
        "cap",
        "predicted_beta",
        (col("alpha") / gamma).alias("alpha"),
        F.pow("specific_risk", 2).alias("variance"),
    )
    local_solver = partial(_solve_local, max_steps=max_steps)
    solved = problem.solve(
        rows,
        lambda small_groups: problem.map_dates(
            small_groups, key_cols, local_solver, **output_fields
        ),
        lambda blocks: _solve_distributed(problem, blocks, max_steps).select(
            *key_cols, *output_fields
        ),
    )
    return solved.withColumn("active_weight", col("weight") - col("benchmark_weight"))


def _newton_subproblem(weight, dual, variance, target):
    """Return the precision and alpha of the subproblem that moves weight * dual towards `target`."""
    return 1 / (variance + dual / weight), target / weight - dual


def _dual_step(weight, dual, target, primal_step):
    return (target - dual * (weight + primal_step)) / weight


def _next_barrier_target(mean_complementarity, step_size):
    """Return the next barrier target, favouring centring over gap reduction after a short step."""
    return mean_complementarity * (0.03 + 0.5 * (1 - step_size) * (1 - step_size))


def _solve_local(dates: WholeDates, max_steps: int) -> dict:
    cap, alpha, variance = (
        np.asarray(dates.table[name]) for name in ("cap", "alpha", "variance")
    )
    group = group_ids(dates.starts, len(cap))

    def reduce_by_date(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, dates.starts)[group]

    weight = benchmark = cap / reduce_by_date(np.add, cap)
    max_alpha = reduce_by_date(np.maximum, alpha)
    dual = (max_alpha - alpha) + (max_alpha - reduce_by_date(np.minimum, alpha))
    n_rows = reduce_by_date(np.add, np.ones(len(cap)))
    step_size = 0.0
    with np.errstate(all="ignore"):
        for steps_left in range(max_steps, -1, -1):
            error = reduce_by_date(np.add, np.minimum(weight, dual / variance))
            is_pending = error > _TOLERANCE
            if not (steps_left and is_pending.any()):
                break
            target = _next_barrier_target(
                reduce_by_date(np.add, weight * dual) / n_rows, step_size
            )
            subproblem = _newton_subproblem(weight, dual, variance, target)
            primal_step = dates.basis(
                *subproblem, np.flatnonzero(is_pending[dates.starts])
            )[0]
            dual_step = np.where(
                is_pending, _dual_step(weight, dual, target, primal_step), 0.0
            )
            max_ratio = reduce_by_date(
                np.fmax, np.fmax(-primal_step / weight, -dual_step / dual)
            )
            step_size = _STEP_DAMPING / np.fmax(max_ratio, _STEP_DAMPING)
            weight, dual = (
                weight + step_size * primal_step,
                dual + step_size * dual_step,
            )

    residuals = [
        reduce_by_date(np.add, (weight - benchmark) * loading)
        for loading in (1.0, dates.beta)
    ]
    return {
        "benchmark_weight": benchmark,
        "weight": np.where(weight * variance < dual, 0.0, weight),
        "converged": (error <= _TOLERANCE)
        & (np.abs(residuals).max(axis=0) <= _CONSTRAINT_TOLERANCE),
    }


def _solve_distributed(
    problem: FactorProblem, blocks: DataFrame, max_steps: int
) -> DataFrame:
    """Run the `_solve_local` iteration with Spark aggregations, alternating between two temp tables."""
    keys = problem.keys
    paths = [temporary_path(blocks.sparkSession, "long-only") for _ in range(2)]
    weight, dual, variance = map(col, ("weight", "price", "variance"))
    alpha_bounds = {"_best": F.max("alpha"), "_worst": F.min("alpha")}
    initial_state = {
        "weight": col("benchmark_weight"),
        "price": (col("_best") - col("alpha")) + (col("_best") - col("_worst")),
        "step": lit(0.0),
    }
    rows = with_aggregates(
        with_cap_weight(blocks, keys, "benchmark_weight"), keys, alpha_bounds
    )
    rows = materialize(
        rows.withColumns(initial_state).drop(*alpha_bounds), "long-only-start"
    )

    active_weight = weight - col("benchmark_weight")
    residual = greatest(
        F.abs(F.sum(active_weight)), F.abs(F.sum(active_weight * col("beta")))
    )
    error = F.sum(least(weight, try_divide(dual, variance)))
    target = col("target")
    primal_step = col("aim")
    dual_step = col("price_move")
    finished = []
    for steps_left in range(max_steps, -1, -1):
        progress = rows.groupBy(*keys).agg(
            ((error > _TOLERANCE) & ~isnan(error) & lit(steps_left > 0)).alias(
                "is_open"
            ),
            ((error <= _TOLERANCE) & (residual <= _CONSTRAINT_TOLERANCE)).alias(
                "converged"
            ),
            _next_barrier_target(avg(weight * dual), first("step")).alias("target"),
        )
        progress = materialize(progress, "long-only-progress")
        all_pending, any_pending = progress.agg(
            bool_and("is_open"), bool_or("is_open")
        ).first()
        with_progress = join_group_stats(rows, progress, keys)
        if not all_pending:
            finished.append(
                materialize(with_progress.filter(~col("is_open")), "long-only-finished")
            )
        if not any_pending:
            break
        subproblem = dict(
            zip(
                ("precision", "alpha"),
                _newton_subproblem(weight, dual, variance, target),
            )
        )
        with_steps = problem.with_basis(
            with_progress.filter("is_open").withColumns(subproblem)
        )
        with_steps = with_steps.withColumn(
            "price_move", _dual_step(weight, dual, target, primal_step)
        )
        with_steps = save(with_steps, paths[steps_left % 2])
        max_ratio = F.max(
            greatest(-primal_step / weight, -dual_step / dual, lit(_STEP_DAMPING))
        )
        step_size = _STEP_DAMPING / col("_strain")
        updates = {
            "weight": weight + step_size * primal_step,
            "price": dual + step_size * dual_step,
            "step": step_size,
        }
        with_max_ratio = with_aggregates(with_steps, keys, {"_strain": max_ratio})
        rows = with_max_ratio.withColumns(updates).select(*rows.columns)
    final_weight = when(weight * variance < dual, 0.0).otherwise(weight)
    return union_by_name(finished).withColumn("weight", final_weight)
