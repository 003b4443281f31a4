"""Test operators on a single series against hand-calculated values."""

import json
import math

import pytest
from pyspark.sql.functions import lit, year
from pytest import approx

from alphaloom.errors import EmptyInputError, SchemaError, SettingError
from alphaloom.operators import (
    configs,
    holdings,
    information,
    panel,
    performance,
    profile,
    quality,
    quantiles,
    scores,
    signals,
)
from alphaloom.sources.tables import BACKTEST_CONFIGS
from tests.support import assert_same_rows, column, day, make_df


def make_single_security_df(spark, column_name, values):
    rows = [(day(i), "A", value) for i, value in enumerate(values)]
    return make_df(spark, f"date date, barrid string, {column_name} double", rows[::-1])


def make_single_date_df(spark, **columns):
    rows = [
        (day(0), f"S{i:02d}", *values)
        for i, values in enumerate(zip(*columns.values()))
    ]
    return make_df(
        spark, f"date date, barrid string, {' double, '.join(columns)} double", rows
    )


def series(spark, column_name, values):
    return make_single_security_df(spark, column_name, values).drop("barrid")


@pytest.fixture
def book(spark):
    weights = {"A": [0.5, 0.3, 0.4], "B": [-0.5, None, -0.1], "C": [None, -0.3, None]}
    rows = [
        (day(i), s, w)
        for s, history in weights.items()
        for i, w in enumerate(history)
        if w is not None
    ]
    return make_df(spark, "date date, barrid string, weight double", rows)


def test_price_screen_uses_previous_row(spark):
    prices = {"A": [6.0, 5.0, 7.0], "B": [4.0, 8.0, 9.0]}
    rows = [
        (day(i), s, price)
        for s, history in prices.items()
        for i, price in enumerate(history)
    ]
    df = make_df(spark, "date date, barrid string, price double", rows)

    def get_retained_keys(scope):
        return {
            (row.barrid, row.date)
            for row in panel.price_screen(df, scope=scope).collect()
        }

    assert get_retained_keys("asset") == {("A", day(1)), ("B", day(2))}
    assert get_retained_keys("table") == {("A", day(1)), ("B", day(2)), ("B", day(0))}


def test_cutoff_date_is_in_sample(spark):
    df = make_df(spark, "date date", [(day(-3),), (day(0),), (day(1),)])
    df = df.withColumn("year", year("date"))
    assert column(panel.sample_split(df, "in"), "date") == [day(-3), day(0)]
    assert column(panel.sample_split(df, "out"), "date") == [day(1)]
    with pytest.raises(SettingError):
        panel.sample_split(df, "both")


def test_rolling_sum_requires_full_window(spark):
    df = make_single_security_df(spark, "x", [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    lagged_df = signals.lag_signal(signals.rolling_sum(df, "x", window=2), periods=1)
    assert column(lagged_df, "signal") == [None, None, 3, 5, None, None, 11]


def test_rolling_sum_has_no_rounding_error_from_values_outside_window(spark):
    df = make_single_security_df(spark, "x", [0.1, 0.2, 1e250, 123456.789, 0.1, 0.2])
    sums = column(signals.rolling_sum(df, "x", window=2), "signal")
    assert sums[1] == sums[5] == approx(0.3, abs=1e-16)


def test_trailing_return_is_null_until_252nd_row(spark):
    values = column(
        signals.trailing_return(make_single_security_df(spark, "return", [0.01] * 253)),
        "signal",
    )
    assert values[:251] == [None] * 251
    assert values[251:] == approx([230 * math.log(1.01)] * 2)


def test_create_signal_requires_transform_to_add_signal_column(spark):
    with pytest.raises(SchemaError, match="signal"):
        signals.create_signal(
            make_single_security_df(spark, "price", [9.0, 9.0]), lambda df: df
        )


def test_scores_and_alphas(session):
    df = make_single_date_df(
        session, signal=[1.0, 2.0, 3.0, None], specific_risk=[0.2] * 4
    )
    scaled_df = scores.scale_alpha(scores.cross_sectional_zscore(df))
    assert column(scaled_df, "score", "barrid") == [-1, 0, 1, None]
    assert column(scaled_df, "alpha", "barrid") == approx([-0.01, 0, 0.01, None])


@pytest.mark.parametrize("values", [[0.1], [0.1] * 7])
def test_zscore_is_null_for_constant_values(spark, values):
    scored_df = scores.cross_sectional_zscore(
        make_single_date_df(spark, signal=values).repartition(3)
    )
    assert column(scored_df, "score") == [None] * len(values)


def test_ties_share_a_bucket(session):
    buckets_df = quantiles.quantile_buckets(
        make_single_date_df(session, alpha=[1.0, 2.0, 2.0, 2.0, 5.0]), 2
    )
    assert column(buckets_df, "bucket", "barrid") == [1, 1, 1, 1, 2]


@pytest.mark.parametrize("num_bins", [1, 11])
def test_quantile_portfolios_rejects_out_of_range_num_bins(spark, num_bins):
    with pytest.raises(SettingError):
        quantiles.quantile_portfolios(make_single_date_df(spark, alpha=[1.0]), num_bins)


def test_histogram_includes_upper_edge_and_pads_constant_range(spark):
    varied_df = profile.signal_histogram(
        make_single_date_df(spark, signal=[0.0, 1.0, 2.0, 3.0, 4.0]), bins=2
    )
    assert column(varied_df, "n_obs", "bin") == [2, 3]
    constant_df = profile.signal_histogram(
        make_single_date_df(spark, signal=[7.0, 7.0]), bins=2
    )
    assert sorted(map(tuple, constant_df.collect())) == [
        (1, 6.5, 7.0, 0),
        (2, 7.0, 7.5, 2),
    ]


def test_performance_metrics(spark):
    returns_df = series(spark, "return", [0.01, 0.03, None]).withColumn(
        "quantile", lit("p_1")
    )
    metrics = quantiles.performance_metrics(returns_df).first()
    assert tuple(metrics)[1:] == approx((5.04, 0.224499, 1.414214, 0.0403, 2), abs=1e-6)


def test_rank_ic_averages_tied_ranks(session):
    values = {
        "alpha": [1.0, 2.0, 2.0, 4.0, 0.0],
        "return": [0.01, 0.03, 0.02, 0.04, None],
    }
    df = make_single_date_df(session, **values)
    for ic_df in (information.rank_ic(df), information.rank_ic(df.drop("return"), df)):
        assert tuple(ic_df.first())[1:] == approx((4, 0.948683), abs=1e-6)


def test_ic_summary_and_cumulative_ic(spark):
    ic_df = series(spark, "ic", [0.1, None, 0.3])
    assert tuple(information.ic_summary(ic_df).first()) == approx(
        (2, 0.2, 1.414214), abs=1e-6
    )
    assert column(information.cumulative_ic(ic_df), "cumulative_ic") == approx(
        [0.1, 0.1, 0.4]
    )


def test_first_day_loss_has_zero_drawdown(spark):
    result = performance.drawdown(series(spark, "return", [-0.1, 0.2, -0.25, 0.1]))
    assert column(result, "drawdown") == approx([0, 0, -0.25, -0.175])


def test_compounding_skips_null_returns_and_stops_at_total_loss(spark):
    returns_df = series(spark, "return", [0.1, None, 0.1, -1.0, 0.5])
    result = performance.drawdown(returns_df)
    log_return_pct = 100 * math.log(1.1)
    assert column(result, "cum_return") == approx(
        [log_return_pct, None, 2 * log_return_pct, None, None]
    )
    assert column(result, "drawdown") == [0, None, 0, -1, -1]
    assert performance.returns_summary(returns_df).first().total_return == -1


def test_sharpe_ratio_is_null_for_constant_returns(spark):
    returns_df = series(spark, "return", [0.1, 0.3 - 0.2, 0.1]).repartition(3)
    assert performance.returns_summary(returns_df).first().annual_sharpe is None
    assert column(performance.rolling_performance(returns_df, 3), "annual_sharpe") == [
        None
    ]


def test_turnover_excludes_entries_and_exits(book):
    turnover_df = holdings.rolling_turnover(holdings.daily_turnover(book), window=2)
    assert column(turnover_df, "two_sided_turnover") == approx([0, 0.2, 0.5])
    assert column(turnover_df, "rolling_turnover") == approx([None, 0.1, 0.35])


def test_traded_weight_includes_entries_and_exits(book):
    assert column(holdings.daily_traded_weight(book), "traded") == approx(
        [1.0, 1.0, 0.5]
    )


def test_portfolio_returns_applies_lagged_weights(spark, book):
    returns_df = make_single_security_df(spark, "return", [0.1, 0.2, 0.3])
    portfolio_returns_df = holdings.portfolio_returns(book, returns_df, lag=1)
    assert column(portfolio_returns_df, "return") == approx([0, 0.1, 0.09])


def test_validate_panel(spark):
    rows = [(day(0), "A"), (day(0), "A"), (day(0), None), (day(0), None), (day(1), "A")]
    df = make_df(spark, "date date, barrid string", rows)
    assert tuple(quality.validate_panel(df, []).first()) == (5, 2, 1)
    with pytest.raises(SchemaError, match="alpha"):
        quality.validate_panel(df, ["alpha"])
    with pytest.raises(EmptyInputError):
        quality.validate_panel(df.limit(0), [])


def test_constraints_are_parsed_as_strict_json(spark):
    texts = [
        *(
            "",
            " ",
            "[",
            "[]",
            "[] x",
            "[]]",
            "[],[]",
            '[],"x"] y',
            "[NaN]",
            "[01]",
            "tru",
            "true",
        ),
        *(
            '["ZeroBeta",]',
            '["ZeroBeta"] []',
            '["Zero\\u0042eta"]',
            '["ZeroBeta "]',
            '"ZeroBeta"',
        ),
        *(
            '["ZeroBeta", null]',
            '[["ZeroBeta"]]',
            '{"a": 1, "a": 2}',
            '\t["ZeroInvestment"]\r\n',
        ),
        *(
            '["ZeroBeta"] // note',
            '["Zero\nBeta"]',
            '["\\q"]',
            json.dumps(["ZeroBeta"] * 50_000),
        ),
    ]

    def parse_constraints(text):
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            parsed = []
        if not isinstance(parsed, list):
            return False, False, "bad_constraints"
        is_valid = all(item in ("ZeroBeta", "ZeroInvestment") for item in parsed)
        status = "ok" if is_valid else "bad_constraints"
        return "ZeroBeta" in parsed, "ZeroInvestment" in parsed, status

    rows = [(config_id, None, None, text) for config_id, text in enumerate(texts)]
    known_signals_df = make_df(spark, "signal_name string", [("my_first_signal",)])
    validated_df = configs.check_backtest_configs(
        make_df(spark, BACKTEST_CONFIGS.schema(), rows), known_signals_df
    )
    expected = [
        (i, "my_first_signal", 50, *parse_constraints(text))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(validated_df, make_df(spark, validated_df.schema, expected))
