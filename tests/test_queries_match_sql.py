"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from alphaloom.errors import EmptyInputError
from tests import awkward
from tests.support import assert_same_rows, discover_queries_with_sql, run_sql

QUERIES = discover_queries_with_sql()

# These need a looser tolerance: the SQL's naive means lose precision on a signal near 250,000.
SCORE_QUERIES = {
    "cross_sectional_zscore",
    "scale_alpha",
    "score_signals",
    "winsorized_scores",
    "industry_neutral_scores",
    "composite_signal",
    "ic_weighted_composite",
}

# One query for each code path where the plan depends on group size.
SIZE_DEPENDENT_QUERIES = (
    "create_signal",
    "score_signals",
    "winsorized_scores",
    "industry_neutral_scores",
    "factor_neutral_alpha",
    "signal_preview",
    "signal_stats",
    "signal_correlations",
    "quantile_buckets",
    "signal_scorecard",
    "rank_ic",
    "backtest_setting_sweep",
    "configured_backtests",
    "portfolio_returns",
    "characteristic_signals",
    "tune_signal",
    "cap_weighted_benchmark",
    "portfolio_capacity",
    "value_at_risk",
    "combined_fund",
    "position_histories",
)

# Queries with intermediate statistics, write or solver steps, which could fail on empty input.
MULTI_STEP_QUERIES = (
    *SIZE_DEPENDENT_QUERIES,
    "price_screen",
    "refresh_signal",
    "refresh_workflow",
    "signal_write_quality",
    "merge_write_quality",
    "signal_families",
    "decile_research",
    "run_backtest",
    "resume_backtest",
    "read_weight_files",
    "replace_weight_years",
    "portfolio_risk_forecast",
    "portfolio_report",
    "research_workflow",
    "linear_alpha_model",
    "stream_asset_updates",
    "stream_create_signal",
    "stream_rebalance",
)

CASES = [
    *(("sample", name) for name in QUERIES),
    *(("awkward", name) for name in QUERIES),
    *(("wide", name) for name in SIZE_DEPENDENT_QUERIES),
    *(("nulls", name) for name in MULTI_STEP_QUERIES),
]


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("nulls")
    awkward.write_null_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, cramped, data_dir, awkward_dir, null_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    inputs = {
        "sample": (spark, data_dir),
        "awkward": (spark, awkward_dir),
        "wide": (cramped, awkward_dir),
        "nulls": (spark, null_dir),
    }

    def assert_matches_sql(dataset: str, query_name: str) -> None:
        (session, input_dir), (query, sql) = inputs[dataset], QUERIES[query_name]
        tolerance = 1e-7 if query_name in SCORE_QUERIES else 1e-9
        assert_same_rows(query(session, input_dir), run_sql(sql, input_dir), tolerance)

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(assert_matches_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_sql(comparisons: dict[tuple, Future], data, name):
    comparisons[data, name].result()


def test_quantile_report_raises_when_all_alphas_are_null(spark, null_dir):
    with pytest.raises(EmptyInputError):
        QUERIES["quantile_report"][0](spark, null_dir)
