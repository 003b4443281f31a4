"""Cross-sectional standardisation, winsorization, neutralisation and blending of signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    least,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from alphaloom.conventions import ASSUMED_IC, SIGNAL_KEY, PANEL_KEY, Columns
from alphaloom.operators.exposures import with_industry, with_style_exposures
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.regression import fitted_value, least_squares
from alphaloom.plans.groups import (
    join_group_stats,
    broadcast_if_small,
    materialize_for_aggregates,
    with_aggregates,
)
from alphaloom.plans.workspace import materialize


def cross_sectional_zscore(
    df: DataFrame, col: str = "signal", by: Columns = ()
) -> DataFrame:
    """Add `score`, the z-score of `col` within each date; null if all values are equal."""
    moments, score = _zscore_exprs(F.col(col))
    return (
        with_aggregates(df, [*by, "date"], moments)
        .withColumn("score", score)
        .drop(*moments)
    )


def scale_alpha(
    df: DataFrame, ic: float = ASSUMED_IC, score: str = "score"
) -> DataFrame:
    """Add `alpha`, the forecast return: IC times score times specific risk (Grinold 1994)."""
    return df.withColumn("alpha", ic * F.col(score) * F.col("specific_risk"))


def winsorized_scores(
    df: DataFrame,
    col: str = "signal",
    limit: float = 3.0,
    passes: int = 5,
    by: Columns = (),
) -> DataFrame:
    """Add the z-score as `raw_score`, and as `score` clipped and restandardised `passes` times."""
    moments, raw_score = _zscore_exprs(F.col(col))
    # Each pass wraps the previous pass's expression, so the rows are never rewritten.
    score, pass_moments = raw_score, []
    for i in range(passes):
        clipped = least(greatest(score, lit(-limit)), lit(limit))
        mean_col, std_col = f"_mean_{i}", f"_std_{i}"
        pass_moments.append({mean_col: avg(clipped), std_col: stddev_samp(clipped)})
        score = try_divide(clipped - F.col(mean_col), std_col)
    return with_aggregates(
        drop_missing(df, col), [*by, "date"], moments, *pass_moments
    ).select(
        *df.columns,
        raw_score.alias("raw_score"),
        when(raw_score.isNotNull(), score).alias("score"),
    )


def industry_neutral_scores(
    df: DataFrame, exposures: DataFrame, by: Columns = ()
) -> DataFrame:
    """Add each row's point-in-time `industry` and its z-score within that industry as `score`."""
    industry_df = with_industry(drop_missing(df, "signal"), exposures)
    industry_df = materialize_for_aggregates(industry_df, [*by, "date"], "industries")
    return cross_sectional_zscore(industry_df, by=[*by, "industry"])


def factor_neutral_alpha(
    df: DataFrame,
    exposures: DataFrame,
    styles: Columns = ("size", "value"),
    by: Columns = (),
) -> DataFrame:
    """Add `neutral_alpha`, the residual of a daily regression of alpha on beta and the styles.

    Duplicate rows count once, so neither input needs to be deduplicated first.
    """
    keys = [*by, "date"]
    features = ["predicted_beta", *styles]
    valid_df = drop_missing(df, "alpha", "predicted_beta")
    features_df = materialize(
        with_style_exposures(valid_df, exposures, styles), "styled"
    )
    fits = least_squares(features_df, "alpha", features, keys).select(
        *keys, "coefficients"
    )
    fitted_df = join_group_stats(
        features_df,
        broadcast_if_small(fits, features_df, keys, len(features) + 1),
        keys,
    )
    residual = F.col("alpha") - fitted_value("coefficients", features)
    return fitted_df.select(*df.columns, residual.alias("neutral_alpha"))


def composite_signal(
    signals: DataFrame,
    signal_weights: DataFrame | None = None,
    by: Columns = SIGNAL_KEY,
) -> DataFrame:
    """Blend long-format signals into `composite`, their mean z-score per date and security.

    `signal_weights` is an optional table with one positive `trust` weight per signal. If given,
    only the signals it lists are included and the mean is weighted.
    """
    scores = cross_sectional_zscore(drop_missing(signals, "signal"), by=by)
    scores = drop_missing(scores, "score")
    if signal_weights is None:
        composite = avg("score")
    else:
        scores = join_group_stats(scores, signal_weights, by, "inner")
        composite = F.sum(F.col("trust") * F.col("score")) / F.sum("trust")
    return scores.groupBy(*PANEL_KEY).agg(
        count("*").alias("n_signals"), composite.alias("composite")
    )


def _zscore_exprs(value: Column) -> tuple[dict[str, Column], Column]:
    """Return the aggregates needed for a z-score and the z-score expression that uses them.

    Integer parts sum exactly, so averaging the integer and fractional parts separately preserves
    precision for values far from zero.
    """
    moments = {
        "_whole": avg(rint(value)),
        "_fraction": avg(value - rint(value)),
        "_std": stddev_samp(value),
        "_least": F.min(value),
        "_greatest": F.max(value),
    }
    int_mean, frac_mean, std, min_value, max_value = map(F.col, moments)
    return moments, when(
        max_value > min_value, try_divide(value - int_mean - frac_mean, std)
    )
