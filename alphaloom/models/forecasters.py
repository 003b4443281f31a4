"""Forecast a security's market-relative return from its own past returns.

Both models are fitted from fixed-size aggregates, so training takes one or two passes over the
examples. A fitted model is a column expression, so scoring requires no shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, row_number, stddev_pop

from alphaloom.conventions import (
    PANEL_KEY,
    IN_SAMPLE_END,
    TRAILING_SKIP,
    TRAILING_WINDOW,
)
from alphaloom.functions.calendar import sample_label
from alphaloom.functions.numeric import sum_columns, double_array, or_zero
from alphaloom.functions.windows import history, so_far
from alphaloom.operators.information import ic_summary, rank_ic
from alphaloom.operators.panel import clipped_returns
from alphaloom.operators.regression import fitted_value, least_squares
from alphaloom.plans.groups import join_group_stats, merge_summaries
from alphaloom.plans.workspace import materialize, save

FEATURES = ("last_day", "last_month", "last_year")


def build_training_examples(
    assets: DataFrame, cutoff: date = IN_SAMPLE_END
) -> DataFrame:
    """Return `sample`, `FEATURES` and `target` for every row with a year of prior returns.

    The features are the mean returns over the last day, the rest of the last month and the rest
    of the last year. The target is the row's return minus the mean over that date's examples.
    """
    max_lag = TRAILING_SKIP + TRAILING_WINDOW - 1

    def trailing_mean(first_lag: int, last_lag: int) -> Column:
        end_sum, start_sum = (
            F.lag("_total", lag).over(history()) for lag in (first_lag, last_lag + 1)
        )
        return (end_sum - or_zero(start_sum)) / (last_lag - first_lag + 1)

    features_df = (
        clipped_returns(assets)
        .withColumn("_total", F.sum("return").over(so_far(["barrid"])))
        .select(
            *PANEL_KEY,
            "return",
            F.lag("return").over(history()).alias("last_day"),
            trailing_mean(2, TRAILING_SKIP - 1).alias("last_month"),
            trailing_mean(TRAILING_SKIP, max_lag).alias("last_year"),
            (row_number().over(history()) > max_lag).alias("_ready"),
        )
    )
    examples = materialize(features_df.filter("_ready").drop("_ready"), "examples")
    market_returns = examples.groupBy("date").agg(avg("return").alias("_market"))
    return join_group_stats(examples, market_returns, ["date"]).select(
        *PANEL_KEY,
        sample_label(cutoff).alias("sample"),
        *FEATURES,
        (col("return") - col("_market")).alias("target"),
    )


class Forecaster(ABC):
    """Base class for models whose fields are lists of numbers, left empty if fitting failed."""

    @abstractmethod
    def forecast(self) -> Column:
        """Return the forecast expression over the `FEATURES` columns; null if fitting failed."""

    def save(self, spark: SparkSession, path: str) -> None:
        fields = (
            double_array(values).alias(name) for name, values in vars(self).items()
        )
        single_row_df = spark.range(0, 1, 1, numPartitions=1)
        save(single_row_df.select(lit(list(FEATURES)).alias("features"), *fields), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        return cls(**spark.read.parquet(path).drop("features").first().asDict())


@dataclass(frozen=True)
class LinearForecaster(Forecaster):
    """Ordinary least squares. `coefficients` holds the intercept, then one value per feature."""

    coefficients: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> LinearForecaster:
        solution = least_squares(examples, "target", FEATURES).first()
        return cls(solution.coefficients if solution and solution.unique else [])

    def forecast(self) -> Column:
        if not self.coefficients:
            return lit(None).cast("double")
        return fitted_value(double_array(self.coefficients), FEATURES)


@dataclass(frozen=True)
class TreeForecaster(Forecaster):
    """A regression tree that splits every feature in two at each level.

    Each node is shrunk towards its parent's forecast, more strongly the fewer examples it has
    (hierarchical shrinkage, Agarwal et al. 2022), which suits a target that is mostly noise.
    `edges` holds the split points feature by feature, `leaves` the forecasts in row-major order.
    """

    edges: list[float]
    leaves: list[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, depth: int = 3, shrinkage: float = 500.0
    ) -> TreeForecaster:
        """Fit the tree. A node with `shrinkage` examples is shrunk halfway towards its parent."""
        feature_stats = examples.agg(
            *(array(avg(name), stddev_pop(name)) for name in FEATURES)
        )
        feature_stats = feature_stats.first()
        if feature_stats[0][0] is None:
            return cls([], [])
        n_bins = 2**depth
        z_scores = [NormalDist().inv_cdf(i / n_bins) for i in range(1, n_bins)]
        # Round to ten decimals so that floating-point summation order cannot change a bin edge.
        edges = [
            round(mean + std * z, 10) for mean, std in feature_stats for z in z_scores
        ]

        counts, sums = np.zeros((2, n_bins ** len(FEATURES)))
        leaf_stats = examples.groupBy(_leaf_index(edges)).agg(
            F.count("*"), F.sum("target")
        )
        for leaf, count, total in leaf_stats.collect():
            counts[leaf], sums[leaf] = count, total

        leaves = np.zeros_like(sums)
        shape = (n_bins,) * len(FEATURES)
        bin_indices = np.indices(shape).reshape(len(FEATURES), -1)
        for levels_below in reversed(range(depth)):
            node_ids = np.ravel_multi_index(bin_indices >> levels_below, shape)
            residual_sums = np.bincount(node_ids, sums - counts * leaves)
            leaves += (residual_sums / (np.bincount(node_ids, counts) + shrinkage))[
                node_ids
            ]
        return cls(edges, leaves.tolist())

    def forecast(self) -> Column:
        if not self.leaves:
            return lit(None).cast("double")
        return double_array(self.leaves)[_leaf_index(self.edges)]


def _leaf_index(edges: list[float]) -> Column:
    index = lit(0)
    for name, feature_edges in zip(
        FEATURES, np.reshape(edges, (len(FEATURES), -1)).tolist()
    ):
        bin_index = sum_columns(
            (col(name) > edge).cast("int") for edge in feature_edges
        )
        index = index * (len(feature_edges) + 1) + bin_index
    return index


def evaluate_forecasts(scored: DataFrame) -> DataFrame:
    """Compute the forecast MSE, the zero-forecast baseline MSE and the rank IC per sample."""
    target = col("target")
    error = col("target") - col("forecast")
    error_metrics = scored.groupBy("sample").agg(
        F.count("*").alias("n_examples"),
        avg(error * error).alias("mse"),
        avg(target * target).alias("base_mse"),
    )
    ic_input = scored.withColumnsRenamed({"forecast": "alpha", "target": "return"})
    ic_metrics = ic_summary(rank_ic(ic_input, by=["sample"]), ["sample"])
    return merge_summaries([error_metrics, ic_metrics], ["sample"])
