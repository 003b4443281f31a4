"""The information coefficient (IC): each date's rank correlation between alpha and return."""

import zlib
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    expr,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    var_pop,
    when,
)

from alphaloom.conventions import SIGNAL_KEY, PANEL_KEY, IN_SAMPLE_END, Columns
from alphaloom.functions.aggregates import differ, mean_over_std, total
from alphaloom.functions.calendar import sample_label
from alphaloom.functions.numeric import or_zero, all_not_null
from alphaloom.functions.windows import before, history, so_far
from alphaloom.operators.panel import drop_missing, sample_split
from alphaloom.operators.signals import lag_signal
from alphaloom.plans.batches import extended, schema_with
from alphaloom.plans.groups import materialize_for_aggregates
from alphaloom.plans.ranking import with_ranks
from alphaloom.plans.workspace import materialize
from alphaloom.sources.tables import LONG, double_types

PAIRED_COLS = ("_paired_alpha", "_paired_return")

# ICs and ICIRs within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-9


def align_alpha_returns(
    alphas: DataFrame, returns: DataFrame | None = None, lag: int = 0, by: Columns = ()
) -> DataFrame:
    """Pair each row's return with the alpha from `lag` rows earlier, dropping incomplete pairs.

    If `returns` is None, the join is skipped and the return column of `alphas` is used.
    """
    pairs = lag_signal(alphas, "alpha", lag, by)
    if returns is not None:
        pairs = pairs.drop("return").join(
            returns.select(*PANEL_KEY, "return"), list(PANEL_KEY)
        )
    return drop_missing(
        pairs.select(*by, *PANEL_KEY, "alpha", "return"), "alpha", "return"
    )


def rank_ic(
    alphas: DataFrame, returns: DataFrame | None = None, lag: int = 0, by: Columns = ()
) -> DataFrame:
    """Compute daily `n_pairs` and Spearman `ic`, using average ranks for ties.

    The IC is null if alpha or return is constant on that date.
    """
    keys = [*by, "date"]
    rank_cols = ("alpha", "return")
    pairs = align_alpha_returns(alphas, returns, lag, by)
    if lag:
        # Materialize so that sizing the date groups does not repeat the per-security shuffle and sort.
        pairs = materialize_for_aggregates(pairs, keys, "lagged-pairs")
    return with_ranks(pairs, keys, rank_cols).groupBy(*keys).agg(*ic_aggs(rank_cols))


def with_paired_columns(df: DataFrame) -> DataFrame:
    """Add `PAIRED_COLS`: alpha and return where both are non-null, otherwise null."""
    has_both = all_not_null("alpha", "return")
    col_mapping = zip(PAIRED_COLS, ("alpha", "return"))
    return df.withColumns(
        {target: when(has_both, col(source)) for target, source in col_mapping}
    )


def ic_aggs(ranked_cols: Columns = PAIRED_COLS) -> list[Column]:
    """Build the `n_pairs` and `ic` aggregates for two columns ranked by `with_ranks`.

    Centred average ranks are doubled to make them integers, so the sums do not depend on row order.
    """

    def centred_rank(name: str) -> Column:
        min_rank, max_rank, count = (
            col(f"{name}_{suffix}") for suffix in ("rank", "last_rank", "count")
        )
        return (min_rank + max_rank - count - 1).cast("double")

    x, y = map(centred_rank, ranked_cols)
    ic = try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y)))
    return [F.count(ranked_cols[0]).alias("n_pairs"), ic.alias("ic")]


def cumulative_ic(ics: DataFrame, by: Columns = ()) -> DataFrame:
    """Add the running sum of the ICs, treating nulls as 0."""
    return ics.withColumn("cumulative_ic", F.sum(or_zero("ic")).over(so_far(by)))


def ic_summary(ics: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute the IC count, mean and `icir` (mean over standard deviation, not annualised)."""
    return ics.groupBy(*by).agg(
        F.count("ic").alias("n_dates"),
        avg("ic").alias("mean_ic"),
        mean_over_std("ic").alias("icir"),
    )


def daily_signal_health(df: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute a signal's daily row and alpha counts, alpha mean and standard deviation, and IC."""
    keys = [*by, "date"]
    grouped = with_ranks(with_paired_columns(df), keys, PAIRED_COLS).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count("alpha").alias("n_alphas"),
        avg("alpha").alias("mean_alpha"),
        stddev_samp("alpha").alias("std_alpha"),
        *ic_aggs(),
    ).drop("n_pairs")


def ic_decay(
    alphas: DataFrame,
    returns: DataFrame,
    lags: Sequence[int] = (0, 1, 5, 22, 63),
    by: Columns = (),
) -> DataFrame:
    """Compute `ic_summary` for alphas lagged by `lag_rows` rows. All lags share one sort and join."""
    lag_cols = {str(lag): F.lag("alpha", lag).over(history(by)) for lag in lags}
    valid_returns = drop_missing(returns.select(*PANEL_KEY, "return"), "return")
    joined_df = (
        alphas.withColumns(lag_cols)
        .select(*by, *PANEL_KEY, *lag_cols)
        .join(valid_returns, list(PANEL_KEY))
    )
    pairs = (
        materialize(joined_df, "lagged-alphas")
        .unpivot([*by, *PANEL_KEY, "return"], list(lag_cols), "lag_rows", "alpha")
        .withColumn("lag_rows", col("lag_rows").cast("int"))
    )
    group_keys = [*by, "lag_rows"]
    return ic_summary(drop_missing(rank_ic(pairs, by=group_keys), "ic"), group_keys)


def signal_leaderboard(
    ics: DataFrame, cutoff: date = IN_SAMPLE_END, by: Columns = SIGNAL_KEY
) -> DataFrame:
    """Compute each signal's in- and out-of-sample IC statistics, and rank by in-sample ICIR."""
    aggs = []
    for sample in ("in", "out"):
        ic = when(sample_label(cutoff) == sample, col("ic"))
        aggs += [
            F.count(ic).alias(f"{sample}_days"),
            avg(ic).alias(f"{sample}_mean_ic"),
            mean_over_std(ic).alias(f"{sample}_icir"),
        ]
    stats_df = ics.groupBy(*by).agg(*aggs)
    # Unpartitioned windows are safe here: there is one row per signal, regardless of panel size.
    n_higher = expr(
        "count(in_icir) over () - count(in_icir) over "
        f"(order by in_icir range between unbounded preceding and {_TIE_TOLERANCE}d following)"
    )
    rank = when(col("in_icir").isNotNull(), n_higher + 1)
    return stats_df.select(*by, rank.alias("in_rank"), *stats_df.columns[len(by) :])


def signal_ic_weights(
    signals: DataFrame, cutoff: date = IN_SAMPLE_END, by: Columns = SIGNAL_KEY
) -> DataFrame:
    """Compute each signal's mean in-sample IC as `trust`, keeping only positive values."""
    ics = rank_ic(sample_split(signals, "in", cutoff), by=by)
    return (
        ics.groupBy(*by)
        .agg(avg("ic").alias("trust"))
        .filter(col("trust") > _TIE_TOLERANCE)
    )


def ic_bootstrap_interval(
    ics: DataFrame,
    resamples: int = 2000,
    confidence: float = 0.95,
    min_dates: int = 30,
    seed: int = 0,
    by: Columns = (),
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for the mean IC (Efron 1979).

    Dates are resampled with replacement. Each task holds one signal's daily ICs, and the random
    draws depend only on `seed` and the signal.
    """
    by = list(by)
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_group(group: pa.Table) -> pa.Table:
        values = np.asarray(group.sort_by("date")["ic"])
        key = group.select(by)[:1]
        rng = np.random.default_rng([seed, zlib.crc32(repr(key.to_pydict()).encode())])
        means = [rng.choice(values, len(values)).mean() for _ in range(resamples)]
        low, high = np.quantile(means, quantiles)
        stats = {"mean_ic": values.mean(), "boot_error": np.std(means, ddof=1)}
        stats = {"n_dates": len(values), **stats, "ic_low": low, "ic_high": high}
        return extended(
            key, **{name: np.array([value]) for name, value in stats.items()}
        )

    schema = schema_with(
        ics,
        by,
        n_dates=LONG,
        **double_types("mean_ic", "boot_error", "ic_low", "ic_high"),
    )
    valid_ics = drop_missing(ics.select(*by, "date", "ic"), "ic")
    return (
        valid_ics.groupBy(*by)
        .applyInArrow(bootstrap_group, schema)
        .filter(col("n_dates") >= min_dates)
    )


def walk_forward_calibration(df: DataFrame, by: Columns = ()) -> DataFrame:
    """For each month, regress return on alpha over all earlier months and report the test MSE.

    Alphas and returns are demeaned by date. Three sums per month are sufficient statistics for
    every expanding-window fit and test, so the input is scanned once.
    """
    n = F.count("*")
    monthly_sums = (
        drop_missing(df, "alpha", "return")
        .groupBy(*by, "date")
        .agg(
            n.alias("n"),
            when(differ("alpha"), n * var_pop("alpha")).alias("xx"),
            when(differ("alpha"), n * covar_pop("alpha", "return")).alias("xy"),
            (n * var_pop("return")).alias("yy"),
        )
        .groupBy(*by, trunc("date", "month").alias("date"))
        .agg(*(total(name).alias(name) for name in ("n", "xx", "xy", "yy")))
    )
    n_test, xx, xy, yy, slope = map(col, ("n", "xx", "xy", "yy", "slope"))
    train_window = before(by)
    fit_cols = {
        "n_train": or_zero(F.sum(n_test).over(train_window)),
        "slope": try_divide(F.sum(xy).over(train_window), F.sum(xx).over(train_window)),
    }
    return monthly_sums.withColumns(fit_cols).select(
        *by,
        col("date").alias("month_start"),
        "n_train",
        n_test.alias("n_test"),
        "slope",
        (F.abs(yy - 2 * slope * xy + slope * slope * xx) / n_test).alias("test_mse"),
        (yy / n_test).alias("base_mse"),
    )
