"""Test that execution strategies are exact on skewed data and produce the expected physical plans."""

import importlib.util
import re
import time
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    exp,
    greatest,
    lag,
    lit,
    randn,
    spark_partition_id,
    when,
)
from pytest import approx

from alphaloom.plans import batches, groups, ranking, selection, sizing, workspace
from alphaloom.plans.components import connected_components
from alphaloom.plans.sizing import BROADCAST_VALUES_SETTING, ROWS_PER_TASK_SETTING
from alphaloom.queries import (
    backtests,
    information,
    inspection,
    panel,
    portfolios,
    quantiles,
    signals,
)
from alphaloom.session import configured
from alphaloom.sources.tables import LONG
from tests.support import assert_same_rows, day, make_df

N_ROWS = 30_000
HIGH_PARALLELISM_CONFIG = {
    ROWS_PER_TASK_SETTING: 200,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.fixture(scope="module")
def hot(spark):
    """Skewed data: two thirds of the rows share one date, and half of the `x` values are 0."""
    rand = col("draw")
    value = (
        when(rand < 0.3, 0.0)
        .when(rand < 0.5, -0.0)
        .when(rand < 0.8, F.round(randn(2), 3))
    )
    df = spark.range(0, N_ROWS, 1, 16).withColumn("draw", F.rand(1))
    return workspace.materialize(
        df.select(
            date_add(lit(day(0)), greatest(lit(0), F.rand(3) * 300 - 200).cast("int")),
            col("id").cast("string"),
            value,
            exp(randn(4) * 5),
        ).toDF("date", "barrid", "x", "y"),
        "hot",
    )


@pytest.mark.parametrize("keys", [["date"], []])
def test_range_partitioned_ranks_are_exact_and_balanced(spark, hot, keys):
    expected = hot.toPandas()
    for name in ("y", "x"):
        grouped = expected.groupby(keys or np.zeros(N_ROWS))[name]
        expected[f"{name}_rank"] = grouped.rank(method="min").astype("Int64")
        expected[f"{name}_last_rank"] = grouped.rank(method="max").astype("Int64")
        count = grouped.transform("count").where(expected[name].notna())
        expected[f"{name}_count"] = count.astype("Int64")
    with configured(spark, HIGH_PARALLELISM_CONFIG):
        ranked_df = ranking.with_ranks(hot, keys, ["y", "x"])
        assert_same_rows(ranked_df, pa.Table.from_pandas(expected))
        assert largest_partition_share(ranked_df) < 0.15


def test_ranking_partitions_are_sized_by_row_count_not_compressed_bytes(spark, hot):
    uniform_df = workspace.materialize(
        hot.withColumn("group", F.hash("barrid") % 500), "even"
    )
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    config = {
        ROWS_PER_TASK_SETTING: 1_000,
        sizing.ROWS_PER_PARTITION_SETTING: N_ROWS // n_tasks,
    }
    with configured(spark, config):
        ranked_df = ranking.with_ranks(uniform_df, ["group"], ["y", "x"])
    assert largest_partition_share(ranked_df) < 2.5 / n_tasks
    assert_same_rows(ranked_df, ranking.with_ranks(uniform_df, ["group"], ["y", "x"]))


def test_thousands_of_range_boundaries_are_planned_quickly(spark, hot):
    with configured(
        spark, {ROWS_PER_TASK_SETTING: 1, "spark.sql.shuffle.partitions": 2000}
    ):
        ranked_df = ranking.with_ranks(hot, [], ["y"])
    start_time = time.monotonic()
    assert ranked_df.select("y_rank").distinct().count() == N_ROWS
    assert time.monotonic() - start_time < 60


def test_aggregates_on_skewed_group_avoid_window(spark, hot):
    expected = hot.withColumn("mean", avg("x").over(Window.partitionBy("date")))
    with configured(spark, HIGH_PARALLELISM_CONFIG):
        result = groups.with_aggregates(hot, ["date"], {"mean": avg("x")})
        assert_same_rows(result, expected)
        assert "Window" not in get_executed_plan(result)


def test_uses_skew_join_when_group_stats_are_too_large_to_broadcast(spark, hot):
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    df = hot.withColumnRenamed("date", "group").repartition(16, "barrid")
    with configured(spark, HIGH_PARALLELISM_CONFIG | skew_join_config):
        joined_df = groups.join_group_stats(
            df, df.groupBy("group").agg(avg("x")), ["group"]
        )
        assert "skew=true" in get_executed_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.15


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, hot):
    duplicates_df = spark.range(N_ROWS).select(
        lit(day(0)), lit("hot"), lit(1.0), lit(1.0)
    )
    with configured(spark, HIGH_PARALLELISM_CONFIG):
        assert "REPARTITION_BY_COL" in get_executed_plan(
            groups.deduplicate(hot, ["barrid"])
        )
        deduplicated_df = groups.deduplicate(hot.union(duplicates_df), ["barrid"])
        assert "REPARTITION_BY_COL" not in get_executed_plan(deduplicated_df)
        assert deduplicated_df.count() == N_ROWS + 1


@pytest.mark.parametrize("accuracy", [selection.ACCURACY, 30])
def test_quantiles_are_exact_in_large_and_small_groups(spark, hot, accuracy):
    probabilities = {
        "least": 0.0,
        "low": 0.013,
        "median": 0.5,
        "near": 0.5001,
        "high": 0.9,
        "most": 1.0,
    }
    for name in ("x", "y"):
        df = hot.dropna(subset=name)
        selector = selection.QuantileSelector(
            ["date"], name, probabilities, {}, accuracy
        )
        with configured(spark, {ROWS_PER_TASK_SETTING: 200}):
            counts_df = selector.counts(df)
        assert counts_df.where(col("date") == day(0)).count() < 1_000
        result = selector.summary(counts_df)
        expected = (
            df.toPandas()
            .groupby("date")[name]
            .quantile([*probabilities.values()])
            .unstack()
        )
        actual = result.orderBy("date").select(*probabilities).toPandas()
        assert actual.to_numpy() == approx(expected.to_numpy(), rel=1e-9)


def test_highly_compressed_duplicates_do_not_fit_one_task(spark, tmp_path):
    spark.range(0, 10**6, 1, 1).select(lit("same")).write.parquet(f"{tmp_path}/a b")
    assert not sizing.fits_one_task(spark.read.parquet(f"{tmp_path}/a b"))


def test_only_skewed_group_uses_skew_handling_plan(spark, hot):
    passes = [{"mean": avg("x")}, {"spread": avg(F.abs(col("x") - col("mean")))}]
    with configured(
        spark, HIGH_PARALLELISM_CONFIG | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        rank_plan = get_executed_plan(ranking.with_ranks(hot, ["date"], ["y", "x"]))
        aggregate_plan = get_executed_plan(
            groups.with_aggregates(hot, ["date"], *passes)
        )
    assert rank_plan.count("/hot-") == aggregate_plan.count("/hot-") == 1


@pytest.mark.parametrize(
    "query", [inspection.signal_stats, inspection.signal_histogram]
)
def test_unaggregated_rows_are_not_shuffled_by_signal_name_alone(
    spark, data_dir, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(query(spark, data_dir))
    exchange_inputs = re.findall(
        r"Exchange hashpartitioning\(signal_name#\d+, \d+\).*\n(.*)", plan
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all("Aggregate" in line for line in exchange_inputs)


def test_approx_quantile_portfolios_avoid_window_repartition_and_sort(spark, data_dir):
    plan = get_executed_plan(quantiles.approx_quantile_portfolios(spark, data_dir))
    assert (
        "Window" not in plan
        and "REPARTITION_BY_COL" not in plan
        and " Sort [" not in plan
    )


def test_with_previous_matches_lag_across_partition_boundaries(spark, hot):
    expected = hot.withColumn("before", lag("x").over(Window.orderBy("barrid")))
    with configured(spark, HIGH_PARALLELISM_CONFIG):
        assert_same_rows(ranking.with_previous(hot, "barrid", "x", "before"), expected)


def test_map_groups_passes_complete_groups_regardless_of_batch_size(spark):
    group_sizes = [1, 4, 4, 9, 1, 1, 2, 8]
    df = make_df(
        spark,
        "key long",
        [(key,) for key, size in enumerate(group_sizes) for _ in range(size)],
    )

    def count_group_rows(table, starts):
        counts = np.diff(starts, append=len(table))
        return table.take(starts).append_column("n", pa.array(counts))

    small_batch_config = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    with configured(spark, small_batch_config):
        schema = batches.schema_with(df, ["key"], n=LONG)
        group_counts = batches.map_groups(
            df, ["key"], count_group_rows, schema
        ).collect()
    assert sorted(map(tuple, group_counts)) == list(enumerate(group_sizes))


def test_connected_components_handles_long_chains(spark):
    nodes = np.random.default_rng(0).permutation(200).tolist()
    chains = [nodes[:150], nodes[150:198], nodes[198:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges = make_df(
        spark, "node long, neighbour long", edges + [edge[::-1] for edge in edges]
    )
    expected = {node: min(chain) for chain in chains for node in chain}
    assert dict(connected_components(edges).collect()) == expected


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    def get_table_dir(df: DataFrame) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_table_dir(workspace.materialize(spark.range(3), "kept"))
    with workspace.temporary_tables():
        create_table = partial(workspace.materialize, spark.range(3))
        temp_dirs = [
            get_table_dir(df)
            for df in workspace.run_concurrently(spark, create_table, ["a", "b"])
        ]
        assert all(path.exists() for path in temp_dirs)
    assert retained_dir.exists() and not any(path.exists() for path in temp_dirs)


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(panel.log_returns(spark, data_dir))
    assert (
        "GreaterThanOrEqual(date,1996-01-01)" in plan
        and "EqualTo(in_universe,true)" in plan
    )
    assert (
        "ReadSchema: struct<date:date,barrid:string,return:double,in_universe:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (signals.trailing_return, 1),
        (signals.score_signals, 1),
        (signals.winsorized_scores, 1),
        (information.daily_ics, 1),
        (backtests.mvo_neutral, 1),
        (backtests.mvo_trading_costs, 1),
        (portfolios.weight_changes, 1),
        (portfolios.daily_returns, 3),
        (information.cumulative_ic, 3),
        (backtests.mvo_factor_risk, 2),
    ],
)
def test_deduplication_adds_no_extra_shuffle(spark, data_dir, query, shuffles):
    assert (
        get_executed_plan(query(spark, data_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_weights_are_unchanged_when_exposures_are_too_large_to_broadcast(
    spark, data_dir
):
    low_broadcast_config = {
        BROADCAST_VALUES_SETTING: 20_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, low_broadcast_config):
        shuffled_df = backtests.mvo_factor_risk(spark, data_dir)
        assert get_executed_plan(shuffled_df).count("Exchange hashpartitioning") == 3
    assert_same_rows(shuffled_df, backtests.mvo_factor_risk(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        signals.trailing_return,
        backtests.mvo_neutral,
        backtests.mvo_factor_risk,
        portfolios.weight_changes,
    ],
)
def test_deduplication_adds_no_extra_sort(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count(" Sort [") == 1


def test_package_is_not_importable_on_test_workers(spark):
    def check_importable(batches):
        yield pa.record_batch(
            {"found": [importlib.util.find_spec("alphaloom") is not None]}
        )

    assert (
        not spark.range(1, numPartitions=1)
        .mapInArrow(check_importable, "found boolean")
        .first()
        .found
    )
