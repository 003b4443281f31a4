"""Portfolio exposures, risk forecasts and return attribution under a factor risk model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    sqrt,
    stack,
    try_divide,
    when,
    year,
)

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.functions.aggregates import total, has_variance
from alphaloom.functions.numeric import or_zero
from alphaloom.functions.windows import group_window
from alphaloom.operators.exposures import (
    distinct_dates,
    factor_names,
    upper_triangle_covariances,
    with_model_date,
)
from alphaloom.operators.holdings import align_weight_returns
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.groups import (
    join_group_stats,
    disable_broadcast,
    merge_summaries,
    union_by_name,
)
from alphaloom.plans.workspace import compact, materialize

SPECIFIC = "specific"


def portfolio_factor_exposures(
    weights: DataFrame, exposures: DataFrame, by: Columns = ()
) -> DataFrame:
    """Compute the weighted `exposure` per date and factor, as of the latest model date."""
    return _aggregate_factor_exposures(
        with_model_date(weights, distinct_dates(exposures)), exposures, by
    )


def _aggregate_factor_exposures(
    weights: DataFrame, exposures: DataFrame, by: Columns
) -> DataFrame:
    valid_exposures = drop_missing(exposures, "exposure").withColumnRenamed(
        "date", "model_date"
    )
    return (
        drop_missing(weights, "weight")
        .join(disable_broadcast(valid_exposures), ["model_date", "barrid"])
        .groupBy(*by, "date", "factor", "model_date")
        .agg(
            F.sum(col("weight") * col("exposure")).alias("exposure"),
            count("*").alias("n_holdings"),
        )
    )


def portfolio_risk_forecast(
    weights: DataFrame,
    risks: DataFrame,
    exposures: DataFrame,
    factor_cov: DataFrame,
    by: Columns = (),
) -> DataFrame:
    """Forecast the annualised factor variance, specific variance and `total_risk` per date.

    `total_risk` is the square root of the sum of the two variances. `risks` holds each security's
    decimal specific_risk by date. Factors stay in long format throughout, so a model may have any
    number of them.
    """
    net_exposures = _materialize_exposures(
        weights, exposures, distinct_dates(factor_cov), by
    )
    return _forecast_risk(
        net_exposures, _specific_variance(weights, risks, by), factor_cov, by
    )


def scenario_risk_forecasts(
    weights: DataFrame,
    risks: DataFrame,
    exposures: DataFrame,
    models: dict[str, DataFrame],
    by: Columns = (),
) -> DataFrame:
    """Return `factor_variance`, `total_risk` and `repair_distance` per date and `scenario`.

    `models` maps scenario names to `repaired_covariances` results derived from the same table.
    Portfolio exposures and specific variances are materialized once and reused for all scenarios.
    """
    model_dates = distinct_dates(next(iter(models.values())))
    net_exposures = _materialize_exposures(weights, exposures, model_dates, by)
    specific_var = materialize(
        compact(_specific_variance(weights, risks, by)), "specific-variances"
    )

    def forecast_scenario(name: str, model: DataFrame) -> DataFrame:
        distances = model.select(
            col("date").alias("model_date"), "repair_distance"
        ).distinct()
        forecast = with_model_date(
            _forecast_risk(net_exposures, specific_var, model, by), model_dates
        )
        return join_group_stats(forecast, distances, ["model_date"]).select(
            *(
                *by,
                "date",
                lit(name).alias("scenario"),
                "factor_variance",
                "total_risk",
            ),
            or_zero("repair_distance").alias("repair_distance"),
        )

    return union_by_name(
        [forecast_scenario(name, model) for name, model in models.items()]
    )


def _specific_variance(weights: DataFrame, risks: DataFrame, by: Columns) -> DataFrame:
    holdings = weights.join(
        risks.select(*PANEL_KEY, "specific_risk"), list(PANEL_KEY), "left"
    )
    weighted_risk = when(col("specific_risk") > 0, col("weight") * col("specific_risk"))
    return holdings.groupBy(*by, "date").agg(
        total(weighted_risk * weighted_risk).alias("specific_variance")
    )


def _materialize_exposures(
    weights: DataFrame, exposures: DataFrame, model_dates: list[date], by: Columns
) -> DataFrame:
    net_exposures = _aggregate_factor_exposures(
        with_model_date(weights, model_dates), exposures, by
    )
    return materialize(
        net_exposures.select(*by, "date", "model_date", "factor", "exposure"),
        "exposures",
    )


def _forecast_risk(
    net_exposures: DataFrame,
    specific_var: DataFrame,
    factor_cov: DataFrame,
    by: Columns,
) -> DataFrame:
    keys = [*by, "date"]
    left, right = (
        net_exposures.toDF(*keys, "model_date", f"factor_{i}", f"held_{i}")
        for i in (1, 2)
    )
    multiplicity = when(col("factor_1") == col("factor_2"), 1).otherwise(2)
    factor_var = (
        join_group_stats(
            left,
            upper_triangle_covariances(factor_cov),
            ["model_date", "factor_1"],
            "inner",
        )
        .groupBy(*keys, "factor_2")
        .agg(F.sum(multiplicity * col("held_1") * col("covariance")).alias("pull"))
        .join(right, [*keys, "factor_2"])
        .groupBy(*keys)
        .agg(F.sum(col("pull") * col("held_2")).alias("factor_variance"))
    )
    total_var = col("factor_variance") + col("specific_variance")
    return (
        merge_summaries([factor_var, specific_var], keys)
        .withColumn("factor_variance", or_zero("factor_variance"))
        .withColumn("total_risk", when(total_var >= 0, sqrt(total_var)))
    )


def return_attribution(
    weights: DataFrame,
    returns: DataFrame,
    exposures: DataFrame,
    factor_returns: DataFrame,
    by: Columns = (),
) -> DataFrame:
    """Compute the summed daily return `contribution` and the `risk_share` per year and `source`.

    A factor's daily contribution is its factor_return times the exposure of the holdings that have
    a return, using the latest exposures published before that date. The residual is attributed to
    'specific'. A risk share is the contribution's covariance with the portfolio return divided by
    that return's variance, so each year's shares sum to 1.
    """
    date_keys = [*by, "date"]
    year_keys = [*by, "year"]
    portfolio_return = col("earned")
    holdings = align_weight_returns(weights, returns, by=by)
    daily_returns = (
        holdings.groupBy(*date_keys)
        .agg(total(col("weight") * col("return")).alias("earned"))
        .withColumn("year", year("date"))
        .withColumn(
            "surprise",
            portfolio_return - avg(portfolio_return).over(group_window(year_keys)),
        )
    )
    daily_returns = materialize(compact(daily_returns), "daily-returns")

    valid_holdings = drop_missing(holdings, "return")
    net_exposures = _aggregate_factor_exposures(
        with_model_date(valid_holdings, distinct_dates(exposures), gap=1), exposures, by
    )
    contribution = col("exposure") * col("factor_return")
    # Add each contribution to its factor and subtract it from the specific return.
    entries = stack(
        lit(2),
        concat(lit("factor:"), "factor"),
        contribution,
        lit(SPECIFIC),
        -contribution,
    )
    contributions = join_group_stats(
        net_exposures, factor_returns, ["date", "factor"], "inner"
    )
    contributions = contributions.select(*date_keys, entries.alias("source", "part"))
    total_returns = daily_returns.withColumns(
        {"source": lit(SPECIFIC), "part": portfolio_return}
    )
    yearly_sums = (
        join_group_stats(contributions, daily_returns, date_keys)
        .unionByName(total_returns)
        .groupBy(*year_keys, "source")
    )
    yearly_sums = yearly_sums.agg(
        F.sum("part").alias("contribution"),
        F.sum(col("part") * col("surprise")).alias("covariation"),
    )

    sources = [
        SPECIFIC,
        *(f"factor:{name}" for name in factor_names(exposures, "factor")),
    ]
    sum_squares = when(
        has_variance(portfolio_return), F.sum(F.pow("surprise", 2))
    ).alias("variation")
    grid = (
        daily_returns.groupBy(*year_keys)
        .agg(sum_squares)
        .withColumn("source", explode(lit(sources)))
    )
    return join_group_stats(grid, yearly_sums, [*year_keys, "source"]).select(
        *year_keys,
        "source",
        or_zero("contribution").alias("contribution"),
        try_divide(or_zero("covariation"), "variation").alias("risk_share"),
    )
