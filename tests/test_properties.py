"""Property-based tests of operator invariants."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exp
from pytest import approx
from alphaloom.operators import information, performance, quantiles, scores, signals
from tests.support import assert_same_rows, column, day, make_df

drawn = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def hundredths(low: int, high: int) -> st.SearchStrategy:
    return st.integers(low, high).map(lambda n: n / 100)


SECURITY_STRATEGY = st.tuples(
    hundredths(-9, 9), hundredths(-9, 9), hundredths(5, 90), hundredths(0, 200)
)
CROSS_SECTIONS_STRATEGY = st.lists(
    st.lists(SECURITY_STRATEGY, min_size=1, max_size=15), min_size=10, max_size=20
)


def panel(spark, dates):
    rows = [
        (day(t), f"{i:02d}", *row)
        for t, securities in enumerate(dates)
        for i, row in enumerate(securities)
    ]
    value_schema = (
        "alpha double, return double, specific_risk double, predicted_beta double"
    )
    return make_df(spark, f"date date, barrid string, {value_schema}", rows)


@drawn
@given(dates=CROSS_SECTIONS_STRATEGY)
def test_zscores_are_shift_and_scale_invariant(spark, dates):
    def compute_zscores(signal):
        df = panel(spark, dates).withColumn("signal", signal)
        return scores.cross_sectional_zscore(df).drop("signal")

    assert_same_rows(
        compute_zscores(250_000 + 30 * col("alpha")),
        compute_zscores(col("alpha")),
        tolerance=1e-8,
    )


@drawn
@given(dates=CROSS_SECTIONS_STRATEGY, num_bins=st.integers(2, 10))
def test_buckets_match_interpolated_quantile_edges(spark, dates, num_bins):
    expected = []
    for rows in dates:
        alphas = [row[0] for row in rows]
        edges = np.quantile(alphas, np.arange(1, num_bins) / num_bins)
        expected += list(1 + np.searchsorted(edges + 1e-12, alphas))
    buckets_df = quantiles.quantile_buckets(panel(spark, dates), num_bins)
    assert column(buckets_df, "bucket", "date", "barrid") == expected


@drawn
@given(dates=CROSS_SECTIONS_STRATEGY)
def test_reversing_alpha_order_negates_rank_ic(spark, dates):
    df = panel(spark, dates)
    reversed_ic_df = information.rank_ic(df.withColumn("alpha", exp(-col("alpha"))))
    assert_same_rows(
        reversed_ic_df.withColumn("ic", -col("ic")), information.rank_ic(df), 0
    )


@drawn
@given(
    values=st.lists(st.floats(-1e9, 1e9), min_size=30, max_size=60),
    window=st.integers(1, 9),
)
def test_rolling_sum_matches_fsum_of_each_window(spark, values, window):
    rows = [(day(t), "A", value) for t, value in enumerate(values)]
    df = make_df(spark, "date date, barrid string, x double", rows)
    summed_df = signals.rolling_sum(df, "x", window)
    expected = [
        math.fsum(values[t : t + window]) for t in range(len(values) - window + 1)
    ]
    assert column(summed_df, "signal")[window - 1 :] == approx(
        expected, rel=1e-15, abs=1e-17
    )


@drawn
@given(returns=st.lists(hundredths(-110, 90), min_size=30, max_size=60))
def test_drawdown_is_between_minus_one_and_zero(spark, returns):
    df = make_df(
        spark, "date date, return double", [(day(t), r) for t, r in enumerate(returns)]
    )
    assert all(
        -1 <= value <= 0 for value in column(performance.drawdown(df), "drawdown")
    )
