"""Estimate a fundamental factor risk model from returns and published exposures.

Each day's returns are regressed cross-sectionally on the exposures known that day. On every model
date, factor returns from earlier periods give the factor covariances, and the residuals give each
security's specific risk and refine its beta, so the estimates have no look-ahead bias.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from alphaloom.conventions import RETURN_LIMIT, TRADING_DAYS
from alphaloom.errors import SettingError
from alphaloom.functions.calendar import date_array
from alphaloom.functions.numeric import clip, dot, or_zero
from alphaloom.operators.exposures import (
    INDUSTRY_PREFIX,
    MARKET_FACTOR,
    distinct_dates,
    exposure_vectors,
    factor_names,
    with_model_date,
)
from alphaloom.operators.panel import clipped_returns, drop_missing
from alphaloom.plans.batches import (
    VECTOR,
    extended,
    gram_matrices,
    map_rows,
    schema_with,
    to_matrix,
    to_vectors,
)
from alphaloom.plans.groups import (
    join_group_stats,
    union_by_name,
    wide_groups,
    with_block_id,
)
from alphaloom.plans.workspace import materialize
from alphaloom.sources.tables import DOUBLE

RIDGE_PENALTY = 1.0

# Prior standard deviation of a security's beta around the value implied by its exposures.
_BETA_PRIOR_STD = 0.3


@dataclass(frozen=True)
class FittedRiskModel:
    """Model outputs, as decimals. Covariances and risks are annualised and keyed by model date."""

    factor_returns: DataFrame
    factor_cov: DataFrame
    security_risk: DataFrame

    def estimates(self) -> DataFrame:
        """Unpivot all tables into rows keyed by `measure`, date, `subject` and optional `other`."""
        renames = dict.fromkeys(["factor", "factor_1", "barrid"], "subject") | {
            "factor_2": "other"
        }
        tables = [self.factor_returns, self.factor_cov, self.security_risk]
        wide_df = union_by_name([table.withColumnsRenamed(renames) for table in tables])
        long_df = wide_df.unpivot(
            ["date", "subject", "other"], None, "measure", "value"
        )
        return drop_missing(long_df, "value").select(
            "measure", "date", "subject", "other", "value"
        )


def fit_risk_model(
    assets: DataFrame,
    exposures: DataFrame,
    lookback: int = 12,
    min_days: int = 40,
    ridge: float = RIDGE_PENALTY,
) -> FittedRiskModel:
    """Fit the model to a panel from `load_assets`.

    Each estimate uses the `lookback` model periods before its date and requires `min_days` returns.
    `ridge` shrinks each factor return towards 0 with the weight of that many securities, which
    stabilises thinly populated factors and has negligible effect in a broad market.
    """
    if not ridge > 0 or min_days < 2:
        raise SettingError("ridge must be positive and min_days at least 2")
    factors = factor_names(exposures, "factor")
    model_dates = distinct_dates(exposures)
    vectors = materialize(exposure_vectors(exposures, factors), "exposures")
    observations = _join_returns_to_exposures(assets, vectors, model_dates)
    daily_fits = materialize(
        _fit_daily_regressions(observations, factors, ridge), "factor-returns"
    )
    estimate_date = _explode_lookback_model_dates(model_dates, lookback)
    covariances = materialize(
        _estimate_factor_covariances(daily_fits, estimate_date, min_days), "covariances"
    )
    residual_risks = _estimate_residual_risks(
        observations, daily_fits, estimate_date, len(factors), min_days
    )
    securities = materialize(
        vectors.join(residual_risks, ["model_date", "barrid"]), "residual-risks"
    )

    return FittedRiskModel(
        factor_returns=_explode_factor_returns(daily_fits, factors),
        factor_cov=_explode_factor_pairs(covariances, factors),
        security_risk=_with_betas(securities, covariances, len(factors)),
    )


def cap_weighted_factor_returns(
    members: DataFrame, exposures: DataFrame, ridge: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate `factor_return` per date and factor from rows with a `cap` and a decimal `return`.

    Returns are clipped and weighted by the square root of cap. Exposures are the latest published
    before the date. Industry returns are constrained to a cap-weighted sum of 0 over all members,
    including those with a missing return.
    """
    factors = factor_names(exposures, "factor")
    model_dates = distinct_dates(exposures)
    k = len(factors)
    is_industry = [name.startswith(INDUSTRY_PREFIX) for name in factors]
    observations = with_model_date(members, model_dates, gap=1)
    observations = observations.join(
        exposure_vectors(exposures, factors), ["model_date", "barrid"]
    )
    observations = materialize(observations, "exposed-members")

    def solve(batch: pa.RecordBatch) -> dict:
        gram = to_matrix(batch["gram"]).reshape(len(batch), k + 1, k + 1)
        inverse = _ridge_inverse(
            gram[:, :k, :k], to_matrix(batch["caps"]) * is_industry, ridge
        )
        return {"returns": to_vectors(np.einsum("dij,dj->di", inverse, gram[:, :k, k]))}

    variables = array_append("exposures", clip("return", RETURN_LIMIT))
    weighted = drop_missing(observations, "return").withColumns(
        {"traits": variables, "weight": sqrt("cap")}
    )
    blocks = with_block_id(weighted, wide_groups(observations, ["date"]))
    factor_caps = array(*(F.sum(col("cap") * col("exposures")[i]) for i in range(k)))
    factor_caps = observations.groupBy("date").agg(
        factor_caps.cast(VECTOR).alias("caps")
    )
    grams = gram_matrices(blocks, ["date"], "traits", "weight").join(
        factor_caps, "date"
    )
    return _explode_factor_returns(
        map_rows(grams, ["date"], solve, returns=VECTOR), factors
    )


def _join_returns_to_exposures(
    assets: DataFrame, vectors: DataFrame, model_dates: list[date]
) -> DataFrame:
    """Join clipped returns to their exposures, splitting dates with many rows into blocks."""
    returns = materialize(clipped_returns(assets), "returns")
    joined = with_model_date(returns, model_dates).join(
        vectors, ["model_date", "barrid"]
    )
    return with_block_id(joined, wide_groups(returns, ["date"]))


def _explode_factor_returns(daily_fits: DataFrame, factors: list[str]) -> DataFrame:
    names = lit(factors).cast("array<string>")
    entries = explode(map_from_arrays(names, "returns"))
    return daily_fits.select("date", entries.alias("factor", "factor_return"))


def _explode_factor_pairs(covariances: DataFrame, factors: list[str]) -> DataFrame:
    names = lit(factors).cast("array<string>")
    cell_index = col("cell")
    cells = covariances.select(
        "model_date", posexplode("matrix").alias("cell", "covariance")
    )
    pairs = cells.select(
        col("model_date").alias("date"),
        names[(cell_index / len(factors)).cast("int")].alias("factor_1"),
        names[cell_index % len(factors)].alias("factor_2"),
        "covariance",
    )
    return pairs.filter(col("factor_1") <= col("factor_2"))


def _fit_daily_regressions(
    observations: DataFrame, factors: list[str], ridge: float
) -> DataFrame:
    """Compute factor `returns`, `market_return` and `inflation` per date.

    `inflation` is the degrees-of-freedom correction for the residual variance. Industry exposures
    sum to the market exposure, so industry returns are constrained to a size-weighted mean of 0.
    """
    k, keys = len(factors), ["model_date", "date"]
    is_industry = np.array(
        [name.startswith(INDUSTRY_PREFIX) for name in factors], dtype=bool
    )
    is_constrained = is_industry & (MARKET_FACTOR in factors)

    def solve(batch: pa.RecordBatch) -> dict:
        gram = to_matrix(batch["gram"]).reshape(len(batch), k + 2, k + 2)
        returns, inflation = _solve_constrained_ridge(gram, is_constrained, ridge)
        market_return = gram[:, k, k + 1] / gram[:, k, k]
        return {
            "returns": to_vectors(returns),
            "inflation": inflation,
            "market_return": market_return,
        }

    variables = concat("exposures", array(lit(1.0), "return"))
    regression_input = observations.withColumns(
        {"traits": variables, "weight": lit(1.0)}
    )
    grams = gram_matrices(regression_input, keys, "traits", "weight")
    return map_rows(
        grams, keys, solve, returns=VECTOR, inflation=DOUBLE, market_return=DOUBLE
    )


def _solve_constrained_ridge(
    gram: np.ndarray, is_constrained: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the regressions for a batch of dates from Gram matrices of (exposures, 1, return)."""
    k = len(is_constrained)
    xtx = gram[:, :k, :k]
    xty = gram[:, :k, k + 1]
    n = gram[:, k, k]
    inverse = _ridge_inverse(xtx, gram[:, :k, k] * is_constrained, ridge)
    effective_dof = np.einsum("dij,dji->d", inverse, xtx)
    return np.einsum("dij,dj->di", inverse, xty), n / (n - effective_dof)


def _ridge_inverse(
    xtx: np.ndarray, constraint_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return each date's ridge inverse, constrained so that weighted factor returns sum to 0."""
    inverse = np.linalg.inv(xtx + ridge * np.eye(xtx.shape[1]))
    direction = np.einsum("dij,dj->di", inverse, constraint_weights)
    denominator = (direction * constraint_weights).sum(axis=1, keepdims=True)
    inverse -= np.einsum(
        "di,dj->dij",
        direction / np.where(denominator > 0, denominator, np.inf),
        direction,
    )
    return inverse


def _explode_lookback_model_dates(model_dates: list[date], lookback: int) -> Column:
    """Explode a row into each later model date whose lookback window includes its period."""
    sorted_dates = date_array(model_dates)
    next_position = array_position(sorted_dates, col("model_date")).cast("int") + 1
    return explode(F.slice(sorted_dates, next_position, lookback))


def _estimate_factor_covariances(
    daily_fits: DataFrame, estimate_date: Column, min_days: int
) -> DataFrame:
    """Compute the flattened, annualised factor covariance `matrix` per model_date."""

    def compute_covariance(group: pa.Table) -> pa.Table:
        returns = to_matrix(group.sort_by("date")["returns"])
        centred = returns - returns.mean(axis=0)
        matrix = centred.T @ centred * TRADING_DAYS / max(len(group) - 1, 1)
        result = extended(
            group.select(["model_date"])[:1], matrix=to_vectors(matrix[None])
        )
        return result if len(group) >= min_days else result[:0]

    grouped = daily_fits.withColumn("model_date", estimate_date).groupBy("model_date")
    return grouped.applyInArrow(
        compute_covariance, schema_with(daily_fits, ["model_date"], matrix=VECTOR)
    )


def _estimate_residual_risks(
    observations: DataFrame,
    daily_fits: DataFrame,
    estimate_date: Column,
    k: int,
    min_days: int,
) -> DataFrame:
    """Compute the annualised residual `variance` and `residual_beta` per model_date and security.

    The residual beta is the market sensitivity not explained by the exposures. Noisier estimates
    are shrunk more strongly towards 0 (Vasicek 1973).
    """
    residual = col("residual")
    market_return = col("market_return")
    terms = {
        "n_days": lit(1),
        "squares": col("inflation") * residual * residual,
        "with_market": residual * market_return,
        "market_squares": market_return * market_return,
    }
    n_days, residual_squares, cross_products, market_squares = map(F.sum, terms)
    beta = try_divide(
        cross_products, market_squares + residual_squares / n_days / _BETA_PRIOR_STD**2
    )
    return (
        join_group_stats(observations, daily_fits.drop("model_date"), ["date"])
        .withColumn("residual", col("return") - dot("exposures", "returns", k))
        .groupBy("model_date", "barrid")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .withColumn("model_date", estimate_date)
        .groupBy("model_date", "barrid")
        .agg(
            when(n_days >= min_days, TRADING_DAYS * residual_squares / n_days).alias(
                "variance"
            ),
            or_zero(beta).alias("residual_beta"),
        )
        .dropna(subset="variance")
    )


def _with_betas(securities: DataFrame, covariances: DataFrame, k: int) -> DataFrame:
    """Compute each security's specific risk and beta to the equal-weight market per model date."""
    mean_exposures = array(*(avg(col("exposures")[i]) for i in range(k)))

    def dot_row_with_market(_: Column, row_index: Column) -> Column:
        products = zip_with(
            F.slice("matrix", row_index * k + 1, k), "market", lambda a, b: a * b
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    market_stats = (
        securities.groupBy("model_date")
        .agg(
            mean_exposures.alias("market"),
            avg("variance").alias("mean_variance"),
            avg("residual_beta").alias("mean_residual_beta"),
            count("*").alias("n"),
        )
        .join(covariances, "model_date")
        .withColumn("with_market", transform("market", dot_row_with_market))
        .drop("matrix")
    )
    market_covariance = dot("exposures", "with_market", k) + col("variance") / col("n")
    market_variance = dot("market", "with_market", k) + col("mean_variance") / col("n")
    beta_adjustment = col("residual_beta") - col("mean_residual_beta")
    return join_group_stats(securities, market_stats, ["model_date"], "inner").select(
        col("model_date").alias("date"),
        "barrid",
        sqrt("variance").alias("specific_risk"),
        (try_divide(market_covariance, market_variance) + beta_adjustment).alias(
            "predicted_beta"
        ),
    )
