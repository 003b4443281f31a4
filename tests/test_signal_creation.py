"""Tests that multiple signals are computed from a single scan of the asset panel."""

from pyspark.sql.functions import col

from alphaloom.operators.signals import create_signal, create_signals
from alphaloom.plans.sizing import ROWS_PER_TASK_SETTING
from alphaloom.session import configured
from alphaloom.sources.tables import ASSETS
from tests.support import assert_same_rows, day, write_table


def test_signal_transforms_reuse_one_shuffle_and_are_independent(spark, tmp_path):
    records = [(day(n), f"S{i}", i, (n * i) % 7) for n in range(9) for i in range(5)]
    rows = [
        (date, name, name, 9.0 + i, r / 2, 20.0, 1.0, True)
        for date, name, i, r in records
    ]
    assets = ASSETS.scan(spark, write_table(tmp_path, ASSETS, rows))
    transforms = [
        lambda df: df.withColumn("signal", col("return")),
        lambda df: df.filter("price > 10").withColumn("signal", -col("price")),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = assets.mapInArrow(count_rows, assets.schema).repartition("barrid")
    with configured(spark, {ROWS_PER_TASK_SETTING: 6}):
        tables = [df.toArrow() for df in create_signals(instrumented_df, transforms)]
    assert rows_read.value == len(rows)
    for table, transform in zip(tables, transforms, strict=True):
        assert len(table)
        assert_same_rows(table, create_signal(assets, transform))
