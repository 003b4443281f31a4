"""In-sample grid search over the trailing return's window and skip, validated out of sample."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, log1p, struct

from alphaloom.conventions import (
    ASSUMED_IC,
    HISTORY_END,
    HISTORY_START,
    MIN_PRICE,
    PANEL_KEY,
    IN_SAMPLE_END,
)
from alphaloom.errors import SettingError
from alphaloom.operators.information import rank_ic, signal_leaderboard
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.signals import RunningTotals, screened_panel, with_alpha
from alphaloom.plans.groups import union_by_name
from alphaloom.plans.workspace import materialize, save, temporary_tables
from alphaloom.sources.assets import load_assets
from alphaloom.sources.signal_store import write_signal

_CANDIDATE_KEY = ("window_rows", "skip_rows")


@temporary_tables()
def tune_signal(
    spark: SparkSession,
    assets_path: str,
    out_dir: str,
    windows: Sequence[int] = (63, 126, 230),
    skips: Sequence[int] = (1, 5, 22),
    cutoff: date = IN_SAMPLE_END,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
) -> DataFrame:
    """Select the trailing return's window and skip by in-sample ICIR.

    Writes and returns `candidates`, with in-sample and out-of-sample ICs for each. Ties are broken
    by shortest window, then shortest skip. If a candidate is `chosen`, its `signal` table is also
    written.
    """
    candidates = {
        f"_{window}_{skip}": (window, skip) for window, skip in product(windows, skips)
    }
    if not candidates:
        raise SettingError("there must be at least one window and one skip")
    # All candidates share a single sort and running total.
    panel = screened_panel(load_assets(spark, assets_path, start, end), min_price)
    totals = RunningTotals(log_return=log1p("return"))
    rolling_sums = {
        name: totals.full_sum("log_return", *params)
        for name, params in candidates.items()
    }
    wide_df = materialize(totals.with_columns(panel, rolling_sums), "candidates")

    key_structs = {
        name: struct(
            *(lit(value).alias(field) for field, value in zip(_CANDIDATE_KEY, params))
        )
        for name, params in candidates.items()
    }
    signal_array = array(
        *(key.withField("signal", col(name)) for name, key in key_structs.items())
    )
    long_df = wide_df.select(
        *PANEL_KEY, "return", "specific_risk", inline(signal_array)
    )
    ics = rank_ic(
        with_alpha(drop_missing(long_df, "signal"), ic, _CANDIDATE_KEY),
        by=_CANDIDATE_KEY,
    )
    all_candidate_keys = spark.range(1).select(inline(array(*key_structs.values())))
    leaderboard = signal_leaderboard(
        union_by_name([ics, all_candidate_keys]), cutoff, _CANDIDATE_KEY
    )
    leaderboard = materialize(leaderboard, "leaderboard")

    best_params = (
        leaderboard.filter(col("in_rank") == 1)
        .select(*_CANDIDATE_KEY)
        .orderBy(*_CANDIDATE_KEY)
        .first()
    )
    is_chosen = lit(False)
    if best_params:
        window, skip = best_params
        is_chosen = (col("window_rows") == window) & (col("skip_rows") == skip)
        signal_df = wide_df.select(
            *panel.columns, col(f"_{window}_{skip}").alias("signal")
        )
        write_signal(
            drop_missing(with_alpha(signal_df, ic), "alpha"), f"{out_dir}/signal"
        )
    return save(
        leaderboard.drop("in_rank").withColumn("chosen", is_chosen),
        f"{out_dir}/candidates",
    )
