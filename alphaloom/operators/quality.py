"""Data quality checks. They take raw tables (`Table.scan`), before deduplication."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    stddev_samp,
    when,
)

from alphaloom.conventions import (
    SIGNAL_KEY,
    HISTORY_END,
    HISTORY_START,
    PANEL_KEY,
    Columns,
)
from alphaloom.errors import SchemaError
from alphaloom.functions.aggregates import total
from alphaloom.functions.numeric import or_zero, all_not_null
from alphaloom.plans.sizing import has_skewed_group, estimate_shuffle_partitions
from alphaloom.sources.tables import require_non_empty

# A score more than this many standard deviations from its date's mean suggests a data error.
EXTREME_SCORE = 4.0


def validate_panel(
    df: DataFrame, required: Columns, keys: Columns = PANEL_KEY
) -> DataFrame:
    """Count rows, null keys and duplicate keys. Raise on a missing column or an empty table."""
    if missing := [
        name for name in dict.fromkeys([*keys, *required]) if name not in df.columns
    ]:
        raise SchemaError(f"the panel has no column {', '.join(missing)}")
    keys_not_null = all_not_null(*keys)
    return _count_rows_per_key(require_non_empty(df, "the panel"), keys, {}).agg(
        total("n_copies").alias("n_rows"),
        total(when(~keys_not_null, col("n_copies"))).alias("n_null_keys"),
        count_if(keys_not_null & (col("n_copies") > 1)).alias("n_duplicate_keys"),
    )


def validate_assets(
    assets: DataFrame, start: date = HISTORY_START, end: date = HISTORY_END
) -> DataFrame:
    """Return one row per security, date and failed check (`problem`), with the key's row count."""
    checks = _asset_quality_checks(start, end)
    key_counts = _count_rows_per_key(
        require_non_empty(assets, "the asset panel"), PANEL_KEY, checks
    )
    key_counts = key_counts.withColumn("repeated", col("n_copies") > 1)
    problems = array(*(when(col(name), name) for name in ["repeated", *checks]))
    check_results = key_counts.select(
        *PANEL_KEY, explode(problems).alias("problem"), "n_copies"
    )
    return check_results.filter(col("problem").isNotNull())


def validate_signals(signals: DataFrame, by: Columns = SIGNAL_KEY) -> DataFrame:
    """Count rows, keys and nulls per signal. `status` is 'empty' if no key has a usable alpha."""
    checks = {
        "n_null_signal": col("signal").isNull(),
        "n_null_alpha": col("alpha").isNull(),
        "n_null_return": col("return").isNull(),
        "n_optimisable": lit(False),
    }
    if {"specific_risk", "predicted_beta"} <= set(signals.columns):
        checks["n_optimisable"] = (col("specific_risk") > 0) & all_not_null(
            "alpha", "predicted_beta"
        )
    has_alpha = col("n_null_alpha") < col("n_keys")
    return (
        _count_rows_per_key(
            require_non_empty(signals, "the signal table"), [*by, *PANEL_KEY], checks
        )
        .groupBy(*by)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_keys"),
            count_if(col("n_copies") > 1).alias("n_duplicate_keys"),
            *(count_if(name).alias(name) for name in checks),
        )
        .withColumn("status", when(has_alpha, "ok").otherwise("empty"))
    )


def panel_quality_aggs(
    start: date = HISTORY_START, end: date = HISTORY_END
) -> list[Column]:
    """Build aggregates for a merged panel: row count, date range, updates and check failures."""
    checks = _asset_quality_checks(start, end)
    failure_counts = (
        count_if(check).alias(f"n_{name}") for name, check in checks.items()
    )
    return [*_extent(), count("update_id").alias("n_updated"), *failure_counts]


def signal_quality_aggs(extreme_score: float = EXTREME_SCORE) -> list[Column]:
    """Build aggregates for a signal table: row count, date range and data quality metrics.

    The metrics reveal issues that would affect the signal's reports and backtest.
    """
    is_optimisable = (col("specific_risk") > 0) & all_not_null(
        "alpha", "predicted_beta"
    )
    return [
        *_extent(),
        count_if(col("return").isNull()).alias("n_null_return"),
        count_if(is_optimisable).alias("n_optimisable"),
        count_if(F.abs("score") > extreme_score).alias("n_extreme_scores"),
        avg("alpha").alias("mean_alpha"),
        stddev_samp("alpha").alias("std_alpha"),
    ]


def _extent() -> list[Column]:
    date_range_aggs = [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    return [count("*").alias("n_rows"), *date_range_aggs]


def _asset_quality_checks(start: date, end: date) -> dict[str, Column]:
    return {
        "date_out_of_range": ~col("date").between(start, end),
        "bad_price": or_zero("price") <= 0,
        "missing_return": col("return").isNull(),
        "total_loss": col("return") <= -100,
        "bad_risk": or_zero("specific_risk") <= 0,
        "missing_beta": col("predicted_beta").isNull(),
        "unknown_universe": col("in_universe").isNull(),
    }


def _count_rows_per_key(
    df: DataFrame, keys: Columns, checks: dict[str, Column]
) -> DataFrame:
    """Count the rows per key, repartitioning first to bound the number of keys per task.

    Keys are nearly unique, so map-side aggregation would hold every key of a task's input files in
    memory without reducing the shuffle. It is only used for small tables or heavily skewed keys.
    """
    flagged = df.select(*keys, *(check.alias(name) for name, check in checks.items()))
    if (num_partitions := estimate_shuffle_partitions(df)) and not has_skewed_group(
        df, keys
    ):
        flagged = flagged.repartition(num_partitions, *keys)
    check_aggs = (bool_or(name).alias(name) for name in checks)
    return flagged.groupBy(*keys).agg(count("*").alias("n_copies"), *check_aggs)
