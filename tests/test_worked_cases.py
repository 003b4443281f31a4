"""Test multi-date and multi-table operators against hand-calculated expected values."""

import math
from datetime import date

from pyspark.sql.functions import col, when
from pytest import approx

from alphaloom.jobs.research import run_workflow
from alphaloom.jobs.tuning import tune_signal
from alphaloom.operators import (
    benchmark,
    capacity,
    holdings,
    information,
    panel,
    quantiles,
    risk,
    scores,
)
from alphaloom.optimize.trading_costs import no_trade_band_weights
from alphaloom.sources.tables import ASSET_DETAILS, ASSETS, EXPOSURES, FACTOR_COV
from tests.support import column, day, make_df, write_table


def table(spark, names: str, *rows: tuple):
    """Build a panel DataFrame from (day offset, barrid, *values) rows.

    `names` is a space-separated list of the value columns, all of type double.
    """
    schema = ", ".join(
        ["date date, barrid string", *(f"{name} double" for name in names.split())]
    )
    return make_df(spark, schema, [(day(offset), *rest) for offset, *rest in rows])


def test_sort_rows_orders_labels_lexicographically(spark):
    rows = [("b", "p_1"), ("a", "spread"), ("a", "p_2"), ("a", "p_10"), ("a", "p_1")]
    shuffled = make_df(spark, "name string, quantile string", rows).repartition(3)
    sorted_rows = panel.sort_rows(shuffled, ["name", "quantile"]).collect()
    assert [row.quantile for row in sorted_rows] == [
        "p_1",
        "p_10",
        "p_2",
        "spread",
        "p_1",
    ]


def test_quantile_transitions_only_count_consecutive_dates(spark):
    alphas = {
        0: {"A": 1, "B": 2, "C": 3, "D": 4},
        1: {"A": 1, "B": 9},
        5: {"B": 1, "C": 2},
    }
    rows = [
        (n, barrid, float(a))
        for n, by_id in alphas.items()
        for barrid, a in by_id.items()
    ]
    result = quantiles.quantile_transitions(table(spark, "alpha", *rows), num_bins=2)
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 1, 0.5),
        (1, 2, 1, 0.5),
        (2, 1, 1, 1.0),
    ]


def test_ic_decay_is_negative_at_lag_one_for_alternating_signal(spark):
    rows = [
        (n, barrid, (-1.0) ** n * i) for n in range(3) for i, barrid in enumerate("ABC")
    ]
    alphas = table(spark, "alpha", *rows)
    returns = table(spark, "return", *rows)
    decay = information.ic_decay(alphas, returns, lags=(0, 1, 2, 3))
    assert sorted(row[:3] for row in decay.collect()) == [
        (0, 3, 1.0),
        (1, 2, -1.0),
        (2, 1, 1.0),
    ]


def test_walk_forward_calibration_uses_slope_from_prior_months(spark):
    # Demeaned alphas are -1 and 1. Demeaned returns are 2x those in January and 5x in February.
    rows = [
        (0, "A", 0.0, 1.0),
        (0, "B", 2.0, 5.0),
        (31, "A", 3.0, -5.0),
        (31, "B", 5.0, 5.0),
    ]
    calibration = information.walk_forward_calibration(
        table(spark, "alpha return", *rows)
    )
    assert sorted(map(tuple, calibration.collect())) == [
        (date(2018, 1, 1), 0, 2, None, None, 4.0),
        (date(2018, 2, 1), 2, 2, 2.0, 9.0, 25.0),
    ]


def test_winsorized_scores_are_clipped_and_restandardized(spark):
    # The standard deviation is 5, giving z-scores of -1.4, -0.2, 0, 0.2 and 1.4.
    # After clipping to [-1, 1], their variance is 0.52.
    rows = [
        (0, barrid, value)
        for barrid, value in zip("ABCDE", [-7.0, -1.0, 0.0, 1.0, 7.0])
    ]
    result = scores.winsorized_scores(
        table(spark, "signal", *rows), limit=1.0, passes=1
    )
    assert column(result, "raw_score", "barrid") == approx([-1.4, -0.2, 0, 0.2, 1.4])
    expected = [score / math.sqrt(0.52) for score in (-1, -0.2, 0, 0.2, 1)]
    assert column(result, "score", "barrid") == approx(expected)


def test_industry_neutral_scores_use_point_in_time_industry(spark):
    loadings = [
        (-5, "A", "ind_x", 1.0),
        (-5, "B", "ind_x", 0.5),
        (-5, "B", "ind_y", 0.5),
    ]
    loadings += [
        (-9, "C", "ind_x", 1.0),
        (0, "C", "ind_y", 1.0),
        (1, "D", "ind_x", 1.0),
    ]
    exposures = make_df(
        spark, EXPOSURES.schema(), [(day(n), *rest) for n, *rest in loadings]
    )
    rows = [(0, barrid, value) for barrid, value in zip("ABCD", [1.0, 3.0, 50.0, 70.0])]
    result = scores.industry_neutral_scores(table(spark, "signal", *rows), exposures)
    assert column(result, "industry", "barrid") == ["ind_x", "ind_x", "ind_y", "none"]
    assert column(result, "score", "barrid") == approx(
        [-(0.5**0.5), 0.5**0.5, None, None]
    )


def test_top_contributors_are_ranked_by_annual_contribution(spark):
    returns = [
        (0, "A", 0.1),
        (1, "A", -0.3),
        (0, "B", 0.4),
        (0, "C", 0.4),
        (-1, "D", 0.2),
    ]
    weights = table(spark, "weight", *((n, barrid, 0.5) for n, barrid, _ in returns))
    top = holdings.top_contributors(weights, table(spark, "return", *returns), n=1)
    assert sorted(map(tuple, top.filter("year = 2018").collect())) == [
        (2018, "best", 1, "B", 0.2, 1),
        (2018, "worst", 1, "A", approx(-0.1), 2),
    ]


def test_risk_forecast_counts_off_diagonal_covariances_twice(spark):
    # Portfolio exposure is 0.5 to factor a and -1 to factor b, so the factor variance is
    # 0.25 * 0.04 + 0.09 - 2 * 0.5 * 0.01 = 0.09.
    exposures = [(day(0), "A", "a", 1.0), (day(0), "B", "b", 2.0)]
    factor_cov = [
        (day(0), "a", "a", 0.04),
        (day(0), "a", "b", 0.01),
        (day(0), "b", "b", 0.09),
    ]
    forecast = risk.portfolio_risk_forecast(
        table(spark, "weight", (3, "A", 0.5), (3, "B", -0.5)),
        table(spark, "specific_risk", (3, "A", 0.8), (3, "B", -1.0)),
        make_df(spark, EXPOSURES.schema(), exposures),
        make_df(spark, FACTOR_COV.schema(), factor_cov),
    )
    assert forecast.first()[1:] == approx((0.09, 0.16, 0.5))


def test_position_trades_only_to_no_trade_band_boundary(spark):
    # The target weight is alpha / 2, with a no-trade band of +/- 0.0005.
    rows = [(n, "A", alpha, 0.2) for n, alpha in enumerate([0.02, 0.0195, 0.01])]
    result = no_trade_band_weights(table(spark, "alpha specific_risk", *rows))
    assert column(result, "weight") == approx([0.0095, 0.0095, 0.0055])
    assert column(result, "trade") == approx([0.0095, 0, -0.004])


def test_market_cap_is_lagged_and_forward_filled_up_to_ten_days(spark):
    caps = table(spark, "market_cap", (0, "A", 5.0), (2, "A", -1.0), (11, "A", 7.0))
    df = table(spark, "return", *((n, "A", 0.0) for n in (0, 1, 3, 10, 11, 12)))
    actual = {
        row.date: row.cap
        for row in benchmark.with_lagged_market_cap(df, caps).collect()
    }
    assert actual == {day(1): 5.0, day(3): 5.0, day(10): 5.0, day(12): 7.0}


def test_capacity_measures_entries_and_exits_against_trailing_month_volume(spark):
    # A's average daily dollar volume is 1 million at entry and 2 million at exit. B has no volume.
    weights = table(spark, "weight", (0, "A", 0.3), (1, "B", -0.4))
    market = [
        (-31, "A", 9.0, 1e9),
        (-30, "A", 10.0, 0.0),
        (-1, "A", 10.0, 2e5),
        (1, "A", 9.0, 1e9),
    ]
    result = capacity.portfolio_capacity(
        weights, table(spark, "price volume", *market), [1, 10]
    )
    assert column(result, "traded", "fund_millions") == approx([1.0, 1.0])
    unfilled = [0.2 + 0.1 + 0.4, 0.29 + 0.28 + 0.4]
    assert column(result, "unfilled", "fund_millions") == approx(unfilled)


def test_return_attribution_uses_lagged_exposures(spark):
    # Portfolio returns are 0.01 on day 0 and 0.05 on day 1. Factor a contributes 0 and 0.03.
    exposures = [
        (day(0), "A", "a", 2.0),
        (day(1), "A", "a", 9.0),
        (day(0), "Z", "b", 1.0),
    ]
    factor_returns = [(day(n), factor, 0.03) for n in (0, 1) for factor in "ab"]
    result = risk.return_attribution(
        table(
            spark, "weight", (0, "A", 0.5), (1, "A", 0.5), (1, "Z", 1.0), (-1, "A", 0.5)
        ),
        table(spark, "return", (0, "A", 0.02), (1, "A", 0.1), (-1, "A", 0.4)),
        make_df(spark, EXPOSURES.schema(), exposures),
        make_df(
            spark, "date date, factor string, factor_return double", factor_returns
        ),
    )
    assert (
        column(result, "source", "year", "source")
        == ["factor:a", "factor:b", "specific"] * 2
    )
    assert column(result, "contribution", "year", "source") == approx(
        [0, 0, 0.2, 0.03, 0, 0.03]
    )
    assert column(result, "risk_share", "year", "source") == approx(
        [None] * 3 + [0.75, 0, 0.25]
    )


def test_benchmark_return_and_concentration_are_cap_weighted(spark):
    # Ten constituents have a cap of 1 and L has a cap of 10, so L's weight is 0.5.
    # Its squared weight is 0.25, and the other squared weights sum to 0.025.
    rows = [(0, f"S{n}", 1.0, 0.02 if n else None) for n in range(10)] + [
        (0, "L", 10.0, -0.01)
    ]
    metrics = benchmark.compute_benchmark_metrics(
        table(spark, "cap return", *rows)
    ).first()
    assert metrics[1:] == approx((11, 20, 0.45 * 0.02 - 0.5 * 0.01, 1 / 0.275, 0.95))


def write_constant_return_panel(base_dir) -> str:
    """Write an assets table where A to E have constant daily returns of 1% to 5%.

    A and B swap ranks on days -1 and 2. A low-priced security, F, is also included.
    """
    overrides = {
        (n, barrid): ret for n in (-1, 2) for barrid, ret in (("A", 1.6), ("B", 1.4))
    }
    rows = [
        (
            day(n),
            barrid,
            barrid,
            20.0,
            overrides.get((n, barrid), float(ret)),
            20.0,
            1.0,
            True,
        )
        for n in range(-9, 4)
        for ret, barrid in enumerate("ABCDE", 1)
    ]
    low_price_rows = [
        (day(n), "F", "F", 7.0, 90.0, 20.0, 1.0, True) for n in range(-9, 4)
    ]
    return write_table(base_dir, ASSETS, rows + low_price_rows)


def test_tune_signal_breaks_ties_by_shortest_window(spark, tmp_path):
    # All windows produce the same ranking, so each IC is 1, or 0.9 on a rank swap. Specific risk
    # is null before day -3, so every candidate has the same four in-sample ICs.
    assets = spark.read.parquet(write_constant_return_panel(tmp_path))
    masked_risk = when(col("date") >= day(-3), col("specific_risk"))
    assets.withColumn("specific_risk", masked_risk).write.parquet(f"{tmp_path}/late")
    df = tune_signal(
        spark, f"{tmp_path}/late", f"{tmp_path}/out", [3, 2], [2, 1], min_price=10
    )
    rows = df.collect()
    assert [(row.window_rows, row.skip_rows) for row in rows if row.chosen] == [(2, 1)]
    metrics = [
        (row.in_days, row.in_icir, row.out_days, row.out_mean_ic) for row in rows
    ]
    assert metrics == [approx((4, 0.975 / 0.05, 3, 2.9 / 3))] * 4
