"""A multi-period rebalancing backtest with factor risk, neutrality constraints and trading costs.

On each date the weights w maximise

    alpha'w - gamma/2 * w'Sw - trade_aversion/2 * (w - held)'S(w - held)

subject to the constraints. The last term is the market-impact cost of Garleanu and Pedersen (2013).
`held` is the previous portfolio after it has drifted with its returns. A security that cannot be
optimised on a date is sold, and a portfolio that has lost all its capital restarts from zero.

The solution retains a fixed fraction of `held` and buys a linear combination of the date's three
basis portfolios. Dates are processed in chunks (the `stretch` column), each starting from the
materialized closing positions of the previous chunk. Within a chunk the portfolio is the sum of the
opening positions and later purchases, so securities are coupled only through a few coefficients per
date. A whole chunk can therefore be solved in three steps:

1. Over blocks of securities, aggregate the cash, beta and return that each past date's portfolios
   contribute to each later date.
2. Iterate over that small date-level table to solve for the coefficients.
3. Replay each security's history using those coefficients.

These steps shuffle every row several times. When there are enough signals to keep the cores busy,
each task instead streams through one signal's chunk, holding only a few dates and the latest
portfolio in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    trunc,
    when,
)

from alphaloom.conventions import GAMMA, NEUTRALITY_CONSTRAINTS, PANEL_KEY, Columns
from alphaloom.errors import SettingError
from alphaloom.functions.numeric import or_zero
from alphaloom.operators.panel import build_calendar, with_calendar
from alphaloom.optimize.factor_risk import (
    BASIS,
    FactorProblem,
    RiskModel,
    WholeDates,
    basis_portfolios,
)
from alphaloom.optimize.problem import (
    validate_settings,
    input_columns,
    filter_optimisable_rows,
)
from alphaloom.optimize.shared_exposures import PERIOD
from alphaloom.plans import sizing
from alphaloom.plans.batches import (
    VECTOR,
    sum_block_vectors,
    extended,
    map_groups,
    group_start_indices,
    schema_with,
    spans,
    to_matrix,
    to_vectors,
)
from alphaloom.plans.groups import (
    join_group_stats,
    union_by_name,
    wide_groups,
    with_block_id,
)
from alphaloom.plans.workspace import materialize, temporary_path
from alphaloom.sources.tables import DOUBLE, double_types

TRADE_AVERSION = 50.0

# Larger chunks need fewer Spark jobs but more computation. The result is unaffected.
CHUNK_DATES = 126

# What each date adds to the portfolio: its basis portfolios, plus the opening positions on the
# first date of a chunk.
_BASIS_COMPONENTS = (*BASIS, "opening")

_SECURITIES_PER_BATCH = 8_192

# A large signal with more than 1 / _MIN_PARALLELISM of all rows is always split into blocks.
_MIN_PARALLELISM = 4


def rebalanced_weights(
    signal: DataFrame,
    returns: DataFrame,
    risk: RiskModel,
    gamma: float = GAMMA,
    trade_aversion: float = TRADE_AVERSION,
    constraints: Columns = NEUTRALITY_CONSTRAINTS,
    by: Columns = (),
    chunk_dates: int = CHUNK_DATES,
) -> DataFrame:
    """Return the drifted `held` weight, new `weight` and `trade` for each date and security.

    `returns` holds decimal returns by date and security. A liquidated position appears as a row
    with weight 0, so the trades account for every change in the portfolio. `signal` may be a plain
    table scan.
    """
    validate_settings(gamma, constraints)
    if trade_aversion < 0:
        raise SettingError(f"trade_aversion must not be negative, not {trade_aversion}")
    spark, by = signal.sparkSession, list(by)
    keys = [*by, "date"]
    position_keys = [*by, *PANEL_KEY]
    retention = trade_aversion / (gamma + trade_aversion)

    valid_df = filter_optimisable_rows(signal.drop("return"), constraints)
    calendar = build_calendar(valid_df, by)
    n_portfolios, n_days = calendar.agg(count("*"), or_zero(F.max("day")) + 1).first()
    if _can_parallelize_by_signal(valid_df, by):
        problem = FactorProblem(risk, constraints, by)
        if problem.dates_fit_tasks(valid_df):
            df = with_calendar(valid_df, calendar).select(
                *(*position_keys, *input_columns(constraints), "precision"),
                floor(col("day") / chunk_dates).alias("stretch"),
                ((col("day") + 1) % chunk_dates == 0).alias("closes"),
            )
            n_chunks = -(-n_days // chunk_dates)
            aim_scale = 1 / (gamma + trade_aversion)
            df = df.drop("specific_risk")
            return _with_trades(
                _rebalance_sequentially(
                    problem, df, returns, n_chunks, retention, aim_scale
                ),
                by,
            )

    df = basis_portfolios(valid_df, risk, constraints, by)
    df = df.join(returns.select(*PANEL_KEY, "return"), list(PANEL_KEY), "left")
    df = join_group_stats(df, calendar, keys).select(
        *position_keys,
        *("next_date", "day", "beta", *BASIS),
        greatest(or_zero("return"), lit(-1.0)).alias("return"),
        floor(col("day") / chunk_dates).alias("stretch"),
    )
    df = _materialize_by_chunk(df, "basis-portfolios")

    chunk_results = []
    skewed_groups = wide_groups(df, [*by, "stretch"])
    should_broadcast = sizing.can_broadcast(
        spark, n_portfolios * (len(keys) + len(_BASIS_COMPONENTS) + 1)
    )
    for chunk_id in range(-(-n_days // chunk_dates)):
        chunk_df = df.filter(col("stretch") == chunk_id)
        if chunk_results:
            chunk_df = chunk_df.join(
                _carryover_positions(chunk_results[-1], by), position_keys, "left"
            )
        chunk_df = chunk_df.withColumn(
            "opening", or_zero("held") if chunk_results else lit(0.0)
        )
        contributions = _contributions(
            with_block_id(chunk_df, skewed_groups), by, min(chunk_dates, n_days)
        )
        coefficients = _solve_basis_coefficients(
            contributions, by, retention, 1 / (gamma + trade_aversion)
        )
        joined_df = join_group_stats(
            chunk_df,
            broadcast(coefficients) if should_broadcast else coefficients,
            keys,
        )
        chunk_results.append(
            materialize(_replay_positions(joined_df, by, retention), "book")
        )

    positions = union_by_name(chunk_results)
    chunk_start_df = df.filter(col("day") % chunk_dates == 0)
    liquidations = _carryover_positions(positions, by).join(
        chunk_start_df, position_keys, "left_anti"
    )
    return _with_trades(
        union_by_name([positions, liquidations.withColumn("weight", lit(0.0))]), by
    )


def _with_trades(positions: DataFrame, by: list[str]) -> DataFrame:
    trade = col("weight") - col("held")
    return positions.select(*by, *PANEL_KEY, "held", "weight", trade.alias("trade"))


def _materialize_by_chunk(df: DataFrame, label: str) -> DataFrame:
    path = temporary_path(df.sparkSession, label)
    df.write.partitionBy("stretch").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _can_parallelize_by_signal(df: DataFrame, by: list[str]) -> bool:
    """Return whether the table is large and balanced enough to parallelize by signal.

    Every signal must either fit in one task or hold at most two cores' share of the rows.
    """
    if not by or sizing.fits_one_task(df):
        return False
    spark, (sample, n_rows) = df.sparkSession, sizing.sample_by_key(df)
    sizes = sample.groupBy(*by).agg(n_rows.alias("n_rows"))
    max_rows, total_rows = sizes.agg(
        or_zero(F.max("n_rows")), or_zero(F.sum("n_rows"))
    ).first()
    parallelism = max(_MIN_PARALLELISM, spark.sparkContext.defaultParallelism / 2)
    return max_rows <= max(sizing.rows_per_task(spark), total_rows / parallelism)


def _rebalance_sequentially(
    problem: FactorProblem,
    df: DataFrame,
    returns: DataFrame,
    n_chunks: int,
    retention: float,
    aim_scale: float,
) -> DataFrame:
    """Rebalance each signal in date order and return materialized positions and liquidations."""
    by = problem.keys[:-1]
    read_dates = problem.date_reader()
    chunk_results = []
    df = problem.beside_exposures(df, [*by, "stretch"])
    if n_partitions := sizing.estimate_shuffle_partitions(df):
        df = df.repartition(n_partitions, *PANEL_KEY)
    df = df.join(returns.select(*PANEL_KEY, "return"), list(PANEL_KEY), "left")
    df = df.withColumn("return", greatest(or_zero("return"), lit(-1.0)))
    df = _materialize_by_chunk(df, "stretches").withColumn(
        "left", lit(None).cast(DOUBLE)
    )

    def rebalance_partition(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        current_key, portfolio = None, None
        for table in tables:
            for group in (
                table[span]
                for span in spans(group_start_indices(table, by), len(table))
            ):
                if (signal_key := group.select(by)[:1].to_pylist()) != current_key:
                    current_key, portfolio = signal_key, group[:0]
                if n_opening := len(group) - group["left"].null_count:
                    portfolio = group[:n_opening]
                    group = group[n_opening:]
                if len(group):
                    positions, portfolio = _rebalance(
                        read_dates(group), portfolio, by, retention, aim_scale
                    )
                    yield positions

    schema = schema_with(
        df, [*by, *PANEL_KEY], **double_types("held", "weight", "left")
    )
    for chunk_id in range(n_chunks):
        chunk_df = df.filter(col("stretch") == chunk_id).drop("stretch")
        if chunk_results:
            # Carried-over positions keep their original date, so they sort before this chunk.
            carryover = (
                chunk_results[-1].filter(col("left").isNotNull()).drop("held", "weight")
            )
            chunk_df = union_by_name(
                [chunk_df, carryover.withColumn(PERIOD, trunc("date", "month"))]
            )
        chunk_results.append(
            materialize(
                problem.walk_dates(chunk_df, rebalance_partition, schema), "book"
            )
        )
    return union_by_name(chunk_results)


def _rebalance(
    dates: WholeDates,
    portfolio: pa.Table,
    by: list[str],
    retention: float,
    aim_scale: float,
) -> tuple[pa.Table, pa.Table]:
    """Rebalance over a batch of dates, starting from the portfolio's closing weights (`left`).

    Return the position rows for those dates and the updated portfolio.
    """
    key_table = dates.table.select([*by, *PANEL_KEY])
    results = []
    precision, alpha, returns, is_chunk_end = (
        np.asarray(dates.table[name])
        for name in ("precision", "alpha", "return", "closes")
    )
    aim_portfolio, cash_hedge, beta_hedge = dates.basis(precision, alpha)
    for span in spans(dates.starts, len(key_table)):
        today = key_table[span]
        positions = np.asarray(portfolio["left"])
        indices = np.asarray(
            pc.index_in(portfolio["barrid"], today["barrid"]).fill_null(-1)
        )
        held = np.zeros(len(today))
        is_sold = (indices < 0) & ~np.isnan(positions)
        held[indices[indices >= 0]] = positions[indices >= 0]
        if n_sold := int(is_sold.sum()):
            sales = today.take(np.zeros(n_sold, int))
            sales = extended(
                sales,
                barrid=portfolio["barrid"].filter(is_sold),
                held=positions[is_sold],
            )
            results.append(
                extended(sales, weight=np.zeros(n_sold), left=pa.nulls(n_sold, "f8"))
            )

        # Add today's aim portfolio to the retained holdings, then hedge residual cash and beta.
        weight = aim_scale * aim_portfolio[span] + retention * held
        weight -= (
            weight.sum() * cash_hedge[span]
            + dates.beta[span] @ weight * beta_hedge[span]
        )
        growth = 1 + returns[span] @ weight
        closing_weight = weight * ((1 + returns[span]) / growth if growth > 0 else 0.0)
        portfolio = extended(today, left=closing_weight)
        carryover = pa.array(closing_weight, mask=~is_chunk_end[span])
        results.append(extended(today, held=held, weight=weight, left=carryover))
    return pa.concat_tables(results).combine_chunks(), portfolio


def _carryover_positions(positions: DataFrame, by: list[str]) -> DataFrame:
    """Return the `held` weight on the date after each position's last row in a chunk."""
    carryover = positions.select(
        *by, col("next_date").alias("date"), "barrid", col("left").alias("held")
    )
    return carryover.dropna(subset=["date", "held"])


def _contributions(df: DataFrame, by: list[str], n_dates: int) -> DataFrame:
    """Compute each date's cash, beta and return contributions.

    There is one set for each of the `_BASIS_COMPONENTS` on each of the chunk's `n_dates` dates.
    """
    keys = [*by, "date"]

    def aggregate_blocks(table: pa.Table, starts: np.ndarray) -> pa.Table:
        boundaries = np.union1d(
            starts, group_start_indices(table, ["barrid"])[::_SECURITIES_PER_BATCH]
        )
        blocks = (table[span] for span in spans(boundaries, len(table)))
        return pa.concat_tables(
            _block_contributions(block, keys, n_dates) for block in blocks
        )

    schema = schema_with(df, keys, contributions=VECTOR)
    partial_sums = map_groups(df, by, aggregate_blocks, schema, ["barrid", "date"])
    return sum_block_vectors(partial_sums, keys, "contributions")


def _block_contributions(block: pa.Table, keys: list[str], n_dates: int) -> pa.Table:
    """Compute `_contributions` for one block, which must be sorted by security and date."""
    basis = np.column_stack([block[name] for name in _BASIS_COMPONENTS])
    characteristics = np.column_stack(
        [np.ones(len(block)), block["beta"], block["return"]]
    )
    # Growth factor since the previous row; 0 if the security was not held on the previous date.
    has_next_day = _has_next_day_row(block, group_start_indices(block, ["barrid"]))
    growth = np.roll(has_next_day * (1 + np.asarray(block["return"])), 1)

    dates = np.asarray(block["date"])
    date_order = np.argsort(dates, kind="stable")
    date_starts = np.unique(dates[date_order], return_index=True)[1]

    # For each security on a date, track the compounded value of its purchases by lag, newest first.
    width = len(_BASIS_COMPONENTS) * n_dates
    prev_rows = np.zeros(1, dtype=int)
    purchases = np.zeros((1, width))
    contributions = np.empty((len(date_starts), characteristics.shape[1], width))
    for day, current_rows in enumerate(np.split(date_order, date_starts[1:])):
        prev_indices = np.minimum(
            np.searchsorted(prev_rows, current_rows - 1), len(prev_rows) - 1
        )
        lagged_purchases = (
            purchases[prev_indices, : -len(_BASIS_COMPONENTS)]
            * growth[current_rows, None]
        )
        prev_rows = current_rows
        purchases = np.hstack([basis[current_rows], lagged_purchases])
        contributions[day] = characteristics[current_rows].T @ purchases
    date_keys = block.select(keys).take(date_order[date_starts])
    return extended(date_keys, contributions=to_vectors(contributions))


def _solve_basis_coefficients(
    contributions: DataFrame, by: list[str], retention: float, aim_scale: float
) -> DataFrame:
    """Solve for each date's `_BASIS_COMPONENTS` coefficients (`mix`) and portfolio `growth`."""
    keys = [*by, "date"]

    def solve_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        daily_contributions = to_matrix(series["contributions"]).reshape(
            len(series), 3, -1
        )
        coefficients = np.empty((len(series), len(_BASIS_COMPONENTS)))
        growth = np.empty(len(series))
        holdings = np.zeros(daily_contributions.shape[2])
        for day, (cash, beta, returns) in enumerate(daily_contributions):
            # Add today's aim portfolio to the earlier purchases, then hedge residual cash and beta.
            holdings = np.concatenate(
                [[aim_scale, 0.0, 0.0, retention], holdings[: -len(_BASIS_COMPONENTS)]]
            )
            holdings[1:3] = -cash @ holdings, -beta @ holdings
            coefficients[day], growth[day] = (
                holdings[: len(_BASIS_COMPONENTS)],
                1 + returns @ holdings,
            )
            holdings *= retention / growth[day] if growth[day] > 0 else 0.0
        return extended(
            series.select(keys), mix=to_vectors(coefficients), growth=growth
        )

    schema = schema_with(contributions, keys, mix=VECTOR, growth=DOUBLE)
    return contributions.groupBy(*by).applyInArrow(solve_series, schema)


def _replay_positions(df: DataFrame, by: list[str], retention: float) -> DataFrame:
    """Replay each security's position over a chunk, setting `left` to its final closing weight."""
    passthrough_cols = [*by, *PANEL_KEY, "next_date"]
    bought = sum(col("mix")[i] * col(name) for i, name in enumerate(_BASIS_COMPONENTS))
    drift = when(col("growth") > 0, (1 + col("return")) / col("growth")).otherwise(0.0)
    input_df = df.select(
        *passthrough_cols, "opening", bought.alias("bought"), drift.alias("drift")
    )

    def compute_positions(table: pa.Table, starts: np.ndarray) -> pa.Table:
        has_next_day = _has_next_day_row(table, starts)
        drift = np.asarray(table["drift"])
        prev_drift = np.roll(has_next_day * drift, 1)
        weight = _linear_recurrence(retention * prev_drift, np.asarray(table["bought"]))
        closing_weight = pa.array(weight * drift, mask=has_next_day)
        held = prev_drift * np.roll(weight, 1) + np.asarray(table["opening"])
        return extended(
            table.select(passthrough_cols),
            held=held,
            weight=weight,
            left=closing_weight,
        )

    schema = schema_with(
        input_df, passthrough_cols, **double_types("held", "weight", "left")
    )
    return map_groups(
        input_df, [*by, "barrid"], compute_positions, schema, order=["date"]
    )


def _has_next_day_row(table: pa.Table, security_starts: np.ndarray) -> np.ndarray:
    """Return whether each row is followed by a row for the same security on its `next_date`."""
    has_next_day = np.asarray(table["next_date"]) == np.roll(
        np.asarray(table["date"]), -1
    )
    has_next_day[security_starts - 1] = False
    return has_next_day


def _linear_recurrence(factor: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Solve y[i] = factor[i] * y[i - 1] + value[i] with a recursive-doubling prefix scan."""
    factor = factor.copy()
    value = value.copy()
    offset = 1
    while factor.any() and offset < len(value):
        value[offset:] += factor[offset:] * value[:-offset]
        factor[offset:] = factor[offset:] * factor[:-offset]
        offset *= 2
    return value
