"""Tests that data quality checks keep task sizes bounded when counting keys."""

from pyspark.sql.functions import col

from alphaloom.operators.quality import validate_signals
from alphaloom.plans.sizing import ROWS_PER_PARTITION_SETTING, ROWS_PER_TASK_SETTING
from alphaloom.session import configured
from alphaloom.sources.tables import SIGNALS
from tests.support import day, write_table
from tests.test_plans import get_executed_plan


def test_repartitions_before_counting_unless_keys_are_skewed(spark, tmp_path):
    n_tasks = spark.sparkContext.defaultParallelism + 3
    n = 10 * n_tasks - 2
    rows = [
        ("s", day(i), "A", None, 0.2, 1.0, 1.0, 0.1 if i else None) for i in range(n)
    ]
    signals_df = SIGNALS.scan(
        spark, write_table(tmp_path, SIGNALS, rows + rows[:1] * 2)
    )
    hot_key_df = (
        signals_df.filter(col("date") == day(1)).crossJoin(spark.range(500)).drop("id")
    )
    with configured(spark, {ROWS_PER_PARTITION_SETTING: 10, ROWS_PER_TASK_SETTING: 10}):
        balanced_result = validate_signals(signals_df)
        skewed_result = validate_signals(signals_df.union(hot_key_df))
        _, repartition_match, upstream_plan = get_executed_plan(
            balanced_result
        ).partition(f", {n_tasks}), REPARTITION_BY_NUM")
        assert repartition_match and "Aggregate" not in upstream_plan
        assert "REPARTITION_BY_NUM" not in get_executed_plan(skewed_result)
    assert tuple(balanced_result.first()) == ("s", n + 2, n, 1, 0, 1, n, n - 1, "ok")
    assert tuple(skewed_result.first()) == ("s", n + 502, n, 2, 0, 1, n, n - 1, "ok")
