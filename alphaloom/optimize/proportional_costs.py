"""A backtest combining proportional trading costs, position limits, neutrality and factor risk.

On each date the weights w maximise

    alpha'w - gamma/2 * w'Sw - cost * sum(|w - held|)

subject to the position limit on every |w| and the constraints. `held` is the weight chosen on the
signal's previous date. A security that cannot be optimised on a date is sold.

Securities are coupled only through a few dual prices per date (see `price_paths`). If each signal's
rows fit in one task, its dates are solved sequentially in that task. Otherwise the dates are split
into chunks, each starting from the materialized positions of the previous chunk. If even a chunk is
too large for a task, all its prices are solved jointly in a few passes over blocks of securities.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit
from pyspark.sql.types import StructType

from alphaloom.conventions import (
    GAMMA,
    NEUTRALITY_CONSTRAINTS,
    PANEL_KEY,
    POSITION_LIMIT,
    TRADING_COST,
    ZERO_BETA,
    ZERO_INVESTMENT,
    Columns,
)
from alphaloom.errors import SettingError
from alphaloom.functions.numeric import or_zero
from alphaloom.operators.covariances import uncorrelated_exposures
from alphaloom.operators.exposures import exposure_matrix, with_exposures
from alphaloom.operators.panel import build_calendar, with_calendar
from alphaloom.optimize.factor_risk import RiskModel
from alphaloom.optimize.price_paths import (
    PositionPanel,
    PathAggregates,
    advance_price_paths,
)
from alphaloom.optimize.problem import (
    centred_betas,
    validate_settings,
    filter_optimisable_rows,
    with_centred_beta,
)
from alphaloom.plans.batches import (
    VECTOR,
    sum_block_vectors,
    codes,
    extended,
    map_groups,
    group_start_indices,
    schema_with,
    spans,
    to_matrix,
    to_vectors,
)
from alphaloom.plans.groups import (
    BLOCK,
    split_skewed_groups,
    union_by_name,
    wide_groups,
    with_block_id,
)
from alphaloom.plans.workspace import materialize, temporary_path
from alphaloom.sources.tables import BOOLEAN, LONG, double_types

MAX_STEPS = 500

# Longer chunks need fewer passes but larger aggregates. Chunk size does not affect the result.
CHUNK_DATES = 42

_SOLUTION_FIELDS = {**double_types("held", "weight"), "converged": BOOLEAN}
_SEARCH_STATE_FIELDS = {
    "trials": VECTOR,
    "n_days": LONG,
    "n_settled": LONG,
    "goes_on": BOOLEAN,
}


def cost_aware_weights(
    signal: DataFrame,
    risk: RiskModel,
    gamma: float = GAMMA,
    cost: float = TRADING_COST,
    limit: float = POSITION_LIMIT,
    constraints: Columns = NEUTRALITY_CONSTRAINTS,
    max_steps: int = MAX_STEPS,
    by: Columns = (),
    chunk_dates: int = CHUNK_DATES,
) -> DataFrame:
    """Return the `held` weight, new `weight`, `trade` and `converged` flag per date and security.

    A closed position appears as a row with weight 0, so the trades account for every change in the
    portfolio. Each date is allowed `max_steps` iterations. A date that does not converge is flagged
    and liquidated, as is the rest of its chunk. Negative eigenvalues of the factor covariances are
    ignored. `signal` may be a plain scan. The output is clustered by signal and chunk.
    """
    validate_settings(gamma, constraints)
    if not (cost >= 0 and limit > 0):
        raise SettingError("cost must not be negative, and limit must be positive")
    by, (factors, model_dates) = list(by), risk.factors_and_dates()
    uncorrelated = uncorrelated_exposures(risk.exposures, risk.factor_cov)
    scaled_exposures = uncorrelated.withColumn("exposure", col("exposure") * gamma**0.5)
    valid_rows = filter_optimisable_rows(signal, constraints)
    solver = _Solver(
        by, len(factors), ZERO_INVESTMENT in constraints, cost, limit, max_steps
    )
    rows = _prepare_solver_rows(valid_rows, gamma, constraints, by, chunk_dates)
    rows = with_exposures(
        rows, scaled_exposures, factors, model_dates, once_per=solver.stretch
    )
    position_keys = [*by, *PANEL_KEY]
    if wide_groups(valid_rows, by) is None:
        positions = _solve_local(rows.withColumn("held", lit(0.0)), solver)
        exits = _carried(positions, by)
    else:
        path = temporary_path(signal.sparkSession, "stretches")
        rows.write.partitionBy("first_day").parquet(path)
        rows = signal.sparkSession.read.schema(rows.schema).parquet(path)
        positions = union_by_name(_solve_by_chunk(rows, solver, chunk_dates))
        exits = _carried(positions, by).join(
            rows.filter(_is_chunk_start()), position_keys, "left_anti"
        )

    exits = exits.hint("rebalance", *by)
    exits = exits.withColumns({"weight": lit(0.0), "converged": lit(True)})
    trade = (col("weight") - col("held")).alias("trade")
    return union_by_name([positions, exits]).select(
        *position_keys, "held", "weight", trade, "converged"
    )


def _prepare_solver_rows(
    rows: DataFrame, gamma: float, constraints: Columns, by: list[str], chunk_dates: int
) -> DataFrame:
    """Select the per-row `PositionPanel` inputs, with each signal's `day`, `next_date` and chunk."""
    beta = col("predicted_beta") if ZERO_BETA in constraints else lit(0.0)
    return with_calendar(rows, build_calendar(rows, by)).select(
        *by,
        (col("day") - col("day") % chunk_dates).alias("first_day"),
        *(*PANEL_KEY, "day", "next_date", "alpha"),
        (col("precision") / gamma).alias("reach"),
        beta.alias("beta"),
    )


def _is_chunk_start() -> Column:
    return col("day") == col("first_day")


def _carried(positions: DataFrame, by: list[str]) -> DataFrame:
    """Carry open positions forward as `held` where the security drops out or the chunk ends."""
    held = positions.select(*by, "next_date", "barrid", "weight").toDF(
        *by, *PANEL_KEY, "held"
    )
    return held.filter(col("date").isNotNull() & (col("held") != 0))


@dataclass(frozen=True)
class _Solver:
    """Executor-side solver kernels. `state` is a one-row table with a chunk's trial price paths."""

    by: list[str]
    n_factors: int
    cash_neutral: bool
    cost: float
    limit: float
    max_steps: int

    @property
    def kept(self) -> list[str]:
        return [*self.by, *PANEL_KEY, "next_date"]

    @property
    def stretch(self) -> list[str]:
        return [*self.by, "first_day"]

    def whole_signals(self, table: pa.Table, starts: np.ndarray) -> pa.Table:
        return pa.concat_tables(
            self._walk(table[signal_slice])
            for signal_slice in spans(starts, len(table))
        )

    def measure(self, block: pa.Table, state: pa.Table) -> pa.Table:
        panel = self._book(self._with_traits(block), state["first_day"][0])
        sums = panel.sums(self._trials(state))
        return extended(state.select(self.stretch), sums=to_vectors(sums.flat()[None]))

    def step(self, state: pa.Table) -> pa.Table:
        trials = self._trials(state)
        flat_sums = to_matrix(state["sums"])[0]
        trials, n_converged = advance_price_paths(
            trials, PathAggregates.for_trials(trials, flat_sums), self.n_factors
        )
        is_pending = n_converged < trials.shape[1] and bool(
            np.isfinite(trials[:, n_converged]).all()
        )
        next_state = (
            to_vectors(trials[None]),
            state["n_days"],
            [n_converged],
            [is_pending],
        )
        return extended(
            state.select(self.stretch), **dict(zip(_SEARCH_STATE_FIELDS, next_state))
        )

    def replay(self, block: pa.Table, state: pa.Table) -> pa.Table:
        block = _mark_position_exits(self._with_traits(block))
        panel = self._book(block, state["first_day"][0])
        n_converged = state["n_settled"][0].as_py()
        return self._replayed(block, panel, self._trials(state)[0], n_converged)

    def _walk(self, rows: pa.Table) -> pa.Table:
        """Solve one signal's dates sequentially, treating each as a single-date chunk."""
        starts = group_start_indices(rows, ["day"])
        if self.cash_neutral:
            rows = extended(rows, beta=centred_betas(np.asarray(rows["beta"]), starts))
        rows = _mark_position_exits(self._with_traits(rows))
        security, _ = codes(rows["barrid"])
        positions = np.bincount(security, rows["held"])
        solved = []
        for day_slice in spans(starts, len(rows)):
            panel = self._book(rows[day_slice], rows["day"][day_slice.start])
            panel = replace(panel, opening=positions[security[day_slice]])
            trials = np.zeros((1, 1, self.n_factors + 2))
            n_converged = 0
            for _ in range(self.max_steps):
                trials, n_converged = advance_price_paths(
                    trials, panel.sums(trials), self.n_factors
                )
                if n_converged:
                    break
            solved.append(
                self._replayed(rows[day_slice], panel, trials[0], n_converged)
            )
            positions[:], positions[security[day_slice]] = 0, solved[-1]["weight"]
        return pa.concat_tables(solved).combine_chunks()

    def _with_traits(self, rows: pa.Table) -> pa.Table:
        exposures = exposure_matrix(rows, rows, self.n_factors)
        loadings = np.column_stack(
            [exposures, np.full(len(rows), self.cash_neutral), rows["beta"]]
        )
        return extended(rows, traits=to_vectors(loadings))

    def _trials(self, state: pa.Table) -> np.ndarray:
        n_days = state["n_days"][0].as_py()
        return to_matrix(state["trials"]).reshape(-1, n_days, self.n_factors + 2)

    def _book(self, rows: pa.Table, first_day: pa.Scalar) -> PositionPanel:
        """Build a `PositionPanel` from date-sorted rows, using `held` as the opening weights."""
        security, _ = codes(rows["barrid"])
        day, alpha, scaled_precision = (
            np.asarray(rows[name]) for name in ("day", "alpha", "reach")
        )
        inputs = (
            alpha,
            scaled_precision,
            to_matrix(rows["traits"]),
            np.bincount(security, rows["held"]),
        )
        return PositionPanel(
            day - first_day.as_py(), security, *inputs, self.cost, self.limit
        )

    def _replayed(
        self, rows: pa.Table, panel: PositionPanel, prices: np.ndarray, n_converged: int
    ) -> pa.Table:
        held, weight = panel.replay(prices)
        held[panel.day > n_converged], weight[panel.day >= n_converged] = 0, 0
        converged = panel.day < n_converged
        return extended(
            rows.select(self.kept), held=held, weight=weight, converged=converged
        )


def _mark_position_exits(rows: pa.Table) -> pa.Table:
    """Set `next_date` to null where the security also has a row on that date. Expects one signal."""
    day = np.asarray(rows["day"])
    row_key = codes(rows["barrid"])[0].astype(np.int64) * (day.max() + 2) + day
    return extended(
        rows,
        next_date=pc.if_else(np.isin(row_key + 1, row_key), None, rows["next_date"]),
    )


def _solve_local(rows: DataFrame, solver: _Solver) -> DataFrame:
    schema = schema_with(rows, solver.kept, **_SOLUTION_FIELDS)
    solved = map_groups(
        rows, solver.by, solver.whole_signals, schema, ["day", "barrid"]
    )
    return materialize(solved, "book")


def _solve_by_chunk(
    rows: DataFrame, solver: _Solver, chunk_dates: int
) -> list[DataFrame]:
    """Solve the chunks in date order and return the materialized positions of each."""
    by, results = solver.by, []
    skewed_groups = wide_groups(rows, solver.stretch)
    n_days = rows.agg(F.max("day")).first()[0] + 1
    for first_day in range(0, n_days, chunk_dates):
        chunk = rows.filter(col("first_day") == first_day)
        skewed_results = []
        if results:
            first_day_rows = chunk.filter(_is_chunk_start())
            first_day_rows = first_day_rows.join(
                _carried(results[-1], by), [*by, *PANEL_KEY], "left"
            )
            chunk = union_by_name([first_day_rows, chunk.filter(~_is_chunk_start())])
        chunk = chunk.withColumn("held", or_zero("held") if results else lit(0.0))
        if skewed_groups is not None:
            chunk, skewed_rows = split_skewed_groups(
                chunk, skewed_groups, solver.stretch
            )
            if solver.cash_neutral:
                skewed_rows = with_centred_beta(skewed_rows, [*by, "date"])
            chunk_length = min(chunk_dates, n_days - first_day)
            with _cached_by_block(
                with_block_id(skewed_rows, skewed_groups), solver.stretch
            ) as blocks:
                skewed_results.append(
                    _solve_chunk_distributed(blocks, solver, chunk_length)
                )
        results.append(union_by_name([_solve_local(chunk, solver), *skewed_results]))
    return results


@contextmanager
def _cached_by_block(rows: DataFrame, keys: list[str]) -> Iterator[DataFrame]:
    """Repartition the rows by block and cache them, so that all passes share a single shuffle."""
    cached = rows.repartition(*keys, BLOCK).sortWithinPartitions(*keys, BLOCK).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _solve_chunk_distributed(
    rows: DataFrame, solver: _Solver, n_days: int
) -> DataFrame:
    """Solve one chunk's dual prices for all signals at once and materialize the positions."""
    keys = solver.stretch
    blocks = materialize(rows.select(*keys, BLOCK).distinct(), "blocks")

    def map_blocks(
        states: DataFrame, kernel: Callable, schema: StructType
    ) -> DataFrame:
        def apply_kernel(block: pa.Table, state: pa.Table) -> pa.Table:
            return kernel(block.sort_by("day"), state) if len(state) else pa.table({})

        states_by_block = states.join(blocks, keys).groupBy(*keys, BLOCK)
        return (
            rows.groupBy(*keys, BLOCK)
            .cogroup(states_by_block)
            .applyInArrow(apply_kernel, schema)
        )

    def update_state(state: pa.Table) -> pa.Table:
        return solver.step(state)

    initial_state = (
        array_repeat(lit(0.0), n_days * (solver.n_factors + 2)),
        n_days,
        0,
        True,
    )
    initial_state = {
        name: lit(value).cast(_SEARCH_STATE_FIELDS[name])
        for name, value in zip(_SEARCH_STATE_FIELDS, initial_state)
    }
    states = blocks.select(*keys).distinct().withColumns(initial_state)
    for _ in range(solver.max_steps * n_days):
        if (pending := states.filter("goes_on")).isEmpty():
            break
        partial_sums = map_blocks(
            pending, solver.measure, schema_with(pending, keys, sums=VECTOR)
        )
        aggregated = (
            sum_block_vectors(partial_sums, keys, "sums")
            .join(pending, keys)
            .groupBy(*keys)
        )
        updated = aggregated.applyInArrow(
            update_state, schema_with(pending, keys, **_SEARCH_STATE_FIELDS)
        )
        states = materialize(
            updated.unionByName(states.filter("NOT goes_on")), "prices"
        )
    positions = map_blocks(
        states, solver.replay, schema_with(rows, solver.kept, **_SOLUTION_FIELDS)
    )
    return materialize(positions, "book")
