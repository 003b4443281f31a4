"""Tests for jobs that feed downstream jobs: bucketed security stores, the fund and quality logs."""

import re
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pytest import approx

from alphaloom.cli import main
from alphaloom.conventions import SIGNAL_KEY
from alphaloom.errors import MissingInputError, SettingError
from alphaloom.jobs.fund import run_combined_fund
from alphaloom.jobs.positions import store_by_security
from alphaloom.jobs.signal_creation import run_create_signal
from alphaloom.operators import fund, holdings, quality
from alphaloom.operators.positions import position_histories
from alphaloom.plans.workspace import save_with_metrics
from alphaloom.sources import weight_store
from alphaloom.sources.assets import load_asset_values
from alphaloom.sources.security_store import SecurityStore
from alphaloom.sources.tables import ASSET_DETAILS, ASSET_UPDATES, ASSETS, WEIGHTS
from tests.support import assert_same_rows, day, make_df, write_table
from tests.test_worked_cases import table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_and_lag_without_shuffle(spark, awkward_dir, tmp_path):
    paths = ASSETS.path_in(awkward_dir), WEIGHTS.path_in(awkward_dir)
    store_by_security(spark, *paths, f"{tmp_path}/first", n_buckets=3)
    files = list(tmp_path.glob("first/assets/*.parquet"))
    bucket_keys = [
        pd.read_parquet(file).set_index(["barrid", "date"]).index for file in files
    ]
    assert len(files) == 3 and all(keys.is_monotonic_increasing for keys in bucket_keys)

    # The copy is not registered in the catalog, like a store written by a previous application.
    shutil.copytree(tmp_path / "first", tmp_path / "it's later")
    store = SecurityStore(spark, f"{tmp_path}/it's later")
    weights = store.read("weights")
    assets = store.read("assets").hint("merge")
    assert assets.count() == sum(map(len, bucket_keys))
    with store.layout_in_use():
        join_plan = get_executed_plan(weights.join(assets, ["barrid", "date"]))
        lag_plan = get_executed_plan(
            holdings.align_weight_returns(weights, assets, lag=1, by=SIGNAL_KEY)
        )
        positions_plan = get_executed_plan(
            position_histories(weights, assets, SIGNAL_KEY)
        )
    assert "SortMergeJoin" in join_plan and not re.search(
        r"Exchange|\bSort \[", join_plan
    )
    assert "Window" in lag_plan and "partitioning" not in lag_plan + positions_plan


def test_store_must_exist_to_read_and_cannot_be_overwritten(
    spark, awkward_dir, tmp_path, capsys
):
    paths = (
        ASSETS.path_in(awkward_dir),
        WEIGHTS.path_in(awkward_dir),
        f"{tmp_path}/store",
    )
    with pytest.raises(MissingInputError, match="store them first"):
        SecurityStore(spark, paths[-1])
    assert main(["store-by-security", *paths, "--n-buckets", "2"], spark) == 0
    assert main(["position-histories", paths[-1], f"{tmp_path}/positions"], spark) == 0
    assert "worst_fall" in capsys.readouterr().out
    with pytest.raises(SettingError, match="not empty"):
        store_by_security(spark, *paths)


def test_position_closes_on_gap_zero_weight_or_sign_change(spark):
    weight_by_day = {0: 1.0, 1: 2.0, 5: 1.0, 6: -1.0, 7: 0.0, 8: -1.0, 10: -1.0}
    weights = table(
        spark,
        "weight",
        *((n, "A", w) for n, w in weight_by_day.items()),
        (9, "B", None),
    )
    returns = table(spark, "return", (0, "A", 0.5), (1, "A", -0.375), (6, "A", 0.25))
    assert position_histories(weights, returns).orderBy("start_date").collect() == [
        ("A", day(0), day(5), 3, "long", False, -0.25, 0.75),
        ("A", day(6), day(6), 1, "short", False, -0.25, 0.25),
        ("A", day(8), day(8), 1, "short", False, 0, 0),
        ("A", day(10), day(10), 1, "short", True, 0, 0),
    ]


def test_fund_allocates_by_inverse_volatility_and_nets_opposite_positions(spark):
    # Portfolio y is three times as volatile as x, and z has zero volatility. Only x has a
    # position on day 3.
    returns = {"x": [0.01, -0.01, 0.02, 0.0], "y": [0.03, -0.03, 0.1], "z": [0.01] * 4}
    daily = [
        (name, day(n), r)
        for name, series in returns.items()
        for n, r in enumerate(series)
    ]
    rows = [
        ("x", 2, "A", 1.0),
        ("y", 2, "A", -1.0),
        ("z", 2, "A", 9.0),
        ("x", 3, "A", 1.0),
    ]
    weights = make_df(
        spark, WEIGHTS.schema(), [(name, day(n), *rest) for name, n, *rest in rows]
    )
    daily = make_df(spark, "signal_name string, date date, return double", daily)
    allocations = fund.inverse_volatility_allocations(daily, window=2)
    positions = fund.scale_weights_by_allocation(weights, allocations)
    metrics = fund.daily_fund_metrics(
        allocations, positions, fund.netted_weights(positions)
    )
    assert [row[1:] for row in metrics.orderBy("date").collect()] == [
        approx((2, 0.75 * 0.02 + 0.25 * 0.1, 1, 0.5, 1, 0.5)),
        approx((1, 0, 1, 1, 0.5, 0.5)),
    ]


def test_saved_fund_weights_reproduce_fund_returns(spark, awkward_dir, tmp_path):
    paths = WEIGHTS.path_in(awkward_dir), ASSETS.path_in(awkward_dir)
    daily = run_combined_fund(spark, *paths, str(tmp_path), window=5)["daily"]
    weights = weight_store.read_weights(spark, f"{tmp_path}/weights")
    returns = holdings.portfolio_returns(
        weights, load_asset_values(spark, paths[1], "return")
    )
    assert_same_rows(returns, daily.select("date", "return"))
    savings = daily.selectExpr(
        "unnetted_leverage - leverage", "unnetted_traded - traded"
    ).toPandas()
    assert (savings.min() > -1e-12).all() and (savings.max() > 1e-3).all()


def test_metrics_are_observed_during_write_without_rescan(spark, tmp_path):
    aggs = [count("*").alias("n"), F.max("id").alias("last")]
    _, metrics = save_with_metrics(spark.range(1_000), f"{tmp_path}/some", aggs)
    # Corrupt the files so that a second scan of the table would fail.
    for file in Path(f"{tmp_path}/some").glob("*.parquet"):
        file.write_bytes(b"no longer Parquet")
    assert metrics.collect() == [(1_000, 999)]
    empty_df = spark.range(9).where("id > 20").groupBy("id").count().orderBy("count")
    assert save_with_metrics(empty_df, f"{tmp_path}/none", aggs)[1].collect() == [
        (0, None)
    ]


def test_each_signal_write_appends_metrics_to_quality_log(spark, awkward_dir, tmp_path):
    paths = (ASSETS.path_in(awkward_dir), f"{tmp_path}/signal")
    log_path = f"{tmp_path}/log"
    expected = []
    for end in (day(0), day(30)):
        signal = run_create_signal(
            spark, *paths, end=end, signal_name="mine", quality_log=log_path
        )
        expected.append(signal.agg(*quality.signal_quality_aggs()).first())
    entries = spark.read.parquet(log_path).orderBy("written_at").collect()
    assert [row.signal_name for row in entries] == ["mine"] * 2
    for entry, expected_row in zip(entries, expected):
        assert entry[1:7] == expected_row[:6] and entry[7:9] == approx(expected_row[6:])
    assert 0 < entries[0].n_rows < entries[1].n_rows
