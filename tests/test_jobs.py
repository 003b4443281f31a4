"""End-to-end job tests covering outputs, rerun behavior and error handling."""

import math
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import floor, lit
from pytest import approx

from alphaloom.conventions import NEUTRALITY_CONSTRAINTS
from alphaloom.errors import (
    EmptyInputError,
    MissingInputError,
    SchemaError,
    SettingError,
)
from alphaloom.jobs import backtest, research, signal_creation, training
from alphaloom.jobs.portfolio_report import run_portfolio_report
from alphaloom.jobs.quantile_report import run_quantile_report
from alphaloom.queries import (
    backtests_sql,
    inspection,
    panel,
    portfolios_sql,
    signals_sql,
)
from alphaloom.sources import weight_store
from alphaloom.sources.assets import load_assets
from alphaloom.sources.tables import (
    ASSET_UPDATES,
    ASSETS,
    BACKTEST_CONFIGS,
    FACTORS,
    SIGNALS,
    WEIGHT_RERUNS,
    WEIGHTS,
)
from tests.support import assert_same_rows, get_file_mtimes, day, run_sql, write_table


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "new" / "out")


@pytest.fixture
def assets_path(awkward_dir) -> str:
    return ASSETS.path_in(awkward_dir)


@pytest.fixture
def signals_path(awkward_dir) -> str:
    return SIGNALS.path_in(awkward_dir)


def store(path: Path, **columns) -> str:
    pd.DataFrame({"date": [day(0)], "barrid": ["A"], **columns}).to_parquet(path)
    return str(path)


def test_load_assets_filters_by_date_range_universe_and_columns(spark, tmp_path):
    universe_flags = [True, True, False, None, True]
    rows = [
        (day(i), "A", "a", math.inf, 1.0, 20.0, 1.0, flag)
        for i, flag in enumerate(universe_flags)
    ]
    path = write_table(tmp_path, ASSETS, rows * 2)
    tradable_df = load_assets(spark, path, day(1), day(4), columns=["price"])
    assert sorted(map(tuple, tradable_df.collect())) == [
        (day(1), "A", None),
        (day(4), "A", None),
    ]
    assert load_assets(spark, path, day(1), day(3), in_universe=False).count() == 3


def test_load_assets_raises_on_missing_or_mistyped_columns(spark, tmp_path):
    path = store(tmp_path / "assets.parquet", price="9.50", in_universe=True)
    with pytest.raises(
        SchemaError, match="price is string, not double; column return is missing"
    ):
        load_assets(spark, path, columns=["price", "return"])
    with pytest.raises(SchemaError, match="volume"):
        load_assets(spark, path, columns=["volume"])
    spark.read.parquet(path).withColumn("volume", lit(7)).write.parquet(
        f"{tmp_path}/wider"
    )
    assert (
        load_assets(spark, f"{tmp_path}/wider", columns=["volume"]).first().volume == 7
    )


@pytest.mark.parametrize(
    ("check", "table"),
    [(panel.validate_assets, ASSETS), (inspection.validate_signals, SIGNALS)],
)
def test_validation_raises_on_missing_empty_or_incomplete_tables(
    spark, tmp_path, check, table
):
    with pytest.raises(MissingInputError):
        check(spark, str(tmp_path))
    write_table(tmp_path, table, [])
    with pytest.raises(EmptyInputError):
        check(spark, str(tmp_path))
    store(table.path_in(tmp_path), alpha=0.1)
    with pytest.raises(SchemaError, match="return is missing"):
        check(spark, str(tmp_path))


def test_create_signal_overwrites_output_and_has_no_lookahead_bias(
    spark, awkward_dir, assets_path, out
):
    signal_creation.run_create_signal(spark, assets_path, out)
    truncated_df = signal_creation.run_create_signal(
        spark, assets_path, out, end=day(0)
    )
    expected = run_sql(
        f"{signals_sql.CREATE_SIGNAL} WHERE date <= '{day(0)}'", awkward_dir
    )
    assert expected.num_rows > 100
    assert_same_rows(truncated_df, expected)


def test_custom_signal_runs_through_backtest_and_report(spark, assets_path, out):
    def low_price_signal(df):
        return df.withColumn("signal", -floor("price"))

    signal_path = f"{out}/signal"
    weights_path = f"{out}/weights"
    signal_creation.run_create_signal(
        spark, assets_path, signal_path, day(-20), day(20), low_price_signal
    )
    backtest.run_backtest(spark, signal_path, weights_path, signal_name="cheap")
    report = run_portfolio_report(
        spark,
        weights_path,
        signal_path,
        f"{out}/report",
        sample="out",
        signal_name="cheap",
    )
    summary = report["summary"].first()
    assert (summary.signal_name, summary.n_days) == ("cheap", 20)
    assert None not in summary and "regression" not in report


def test_quantile_report_writes_all_tables(spark, awkward_dir, signals_path, out):
    factors_path = FACTORS.path_in(awkward_dir)
    run_quantile_report(spark, signals_path, out, factors_path, 3, "in", day(-10))
    tables = {path.name: pd.read_parquet(path) for path in Path(out).iterdir()}
    assert set(tables) == {
        *(
            "coverage",
            "signal_stats",
            "histogram",
            "daily_returns",
            "cumulative_returns",
        ),
        *("metrics", "scorecard", "regression"),
    }
    assert all(len(table) for table in tables.values())
    assert tables["coverage"].last_date.max() == day(-10)
    assert set(tables["regression"]["quantile"]) == {"p_1", "p_2", "p_3", "spread"}
    assert tables["histogram"].n_obs.sum() == tables["signal_stats"].n_obs.sum()


def test_portfolio_report_resets_metrics_at_sample_cutoff(
    spark, awkward_dir, signals_path, out
):
    weights_path, assets_path, factors_path = (
        t.path_in(awkward_dir) for t in (WEIGHTS, ASSETS, FACTORS)
    )
    report = run_portfolio_report(
        spark, weights_path, signals_path, out, assets_path, factors_path, "out"
    )
    assert {path.name for path in Path(out).iterdir()} == {
        *(
            "coverage",
            "daily_returns",
            "daily_leverage",
            "daily_turnover",
            "daily_ic",
            "summary",
        ),
        *(
            "returns_summary",
            "drawdown_summary",
            "leverage_summary",
            "turnover_summary",
        ),
        "regression",
    }
    for name in (
        "returns_summary",
        "drawdown_summary",
        "leverage_summary",
        "turnover_summary",
    ):
        summary_sql = getattr(portfolios_sql, name.upper())
        statement = (
            f"SELECT * EXCLUDE (sample) FROM ({summary_sql}) WHERE sample = 'out'"
        )
        assert_same_rows(report[name], run_sql(statement, awkward_dir))


def test_reports_and_backtests_raise_on_invalid_input(
    spark, awkward_dir, tmp_path, out
):
    weights_path = WEIGHTS.path_in(awkward_dir)
    signals_path = SIGNALS.path_in(awkward_dir)
    alphas_only_path = store(tmp_path / "alphas.parquet", alpha=0.1)
    with pytest.raises(EmptyInputError, match="weight"):
        run_portfolio_report(
            spark, write_table(tmp_path, WEIGHTS, []), signals_path, out
        )
    with pytest.raises(EmptyInputError, match="signal"):
        run_portfolio_report(
            spark, weights_path, write_table(tmp_path, SIGNALS, []), out
        )
    with pytest.raises(SchemaError, match="weight is missing"):
        run_portfolio_report(spark, alphas_only_path, signals_path, out)
    with pytest.raises(SchemaError, match="return is missing"):
        run_quantile_report(spark, alphas_only_path, out)
    with pytest.raises(SchemaError, match="specific_risk is missing"):
        backtest.run_backtest(spark, alphas_only_path, out)
    with pytest.raises(MissingInputError, match="create the signal first"):
        backtest.run_backtest(spark, f"{tmp_path}/absent", out)
    with pytest.raises(EmptyInputError, match="'absent'"):
        backtest.run_backtest(spark, signals_path, out, signal_name="absent")
    with pytest.raises(SettingError, match="LongOnly"):
        backtest.run_backtest(spark, signals_path, out, constraints=["LongOnly"])
    assert not Path(out).exists()


def test_backtest_rerun_overwrites_only_selected_signal(
    spark, awkward_dir, signals_path, out
):
    backtest.run_backtest(spark, signals_path, out)
    weights_df = backtest.run_backtest(
        spark, signals_path, out, gamma=100, signal_name="2017"
    )
    halved_weight_sql = "if(signal_name = '2017', weight / 2, weight) AS weight"
    expected_sql = f"SELECT * REPLACE ({halved_weight_sql}) FROM ({backtests_sql.MVO_UNCONSTRAINED})"
    assert_same_rows(weights_df.drop("year"), run_sql(expected_sql, awkward_dir))
    assert sorted(path.name for path in Path(out).glob("year=*")) == [
        "year=2017",
        "year=2018",
    ]
    with pytest.raises(SettingError, match="another job"):
        backtest.resume_backtest(spark, signals_path, out)


def test_resume_skips_completed_years_and_recomputes_incomplete_ones(
    spark, awkward_dir, out
):
    def resume(**options):
        signals_path = SIGNALS.path_in(awkward_dir)
        progress = backtest.resume_backtest(
            spark, signals_path, out, 50, NEUTRALITY_CONSTRAINTS, **options
        )
        return {(row.year, row.attempt) for row in progress.collect()}

    assert resume(last_year=2017) == {(2017, 1)}
    mtimes_2017 = get_file_mtimes(f"{out}/year=2017")
    # Simulate a partition left by a crashed job: data files but no completion marker.
    shutil.copytree(
        f"{out}/year=2017", f"{out}/year=2018", ignore=shutil.ignore_patterns("*_F*")
    )
    assert {row.year for row in weight_store.read_weights(spark, out).collect()} == {
        2017
    }

    assert resume() == {(2017, 1), (2018, 2)}
    assert get_file_mtimes(f"{out}/year=2017") == mtimes_2017
    expected = run_sql(backtests_sql.RUN_BACKTEST, awkward_dir)
    assert_same_rows(weight_store.scan_weights(spark, out), expected)

    final_mtimes = get_file_mtimes(out)
    assert resume() == {(2017, 1), (2018, 2)}
    assert get_file_mtimes(out) == final_mtimes
    with pytest.raises(SettingError, match="other settings"):
        resume(signal_name="Case")
    with pytest.raises(SettingError, match="resumable"):
        backtest.run_backtest(spark, SIGNALS.path_in(awkward_dir), out)


def test_invalid_configs_are_recorded_and_valid_configs_run(
    spark, awkward_dir, signals_path, out
):
    configs_path = BACKTEST_CONFIGS.path_in(awkward_dir)
    backtest.run_configured_backtests(spark, configs_path, signals_path, out)
    statuses = pd.read_parquet(f"{out}/configs").set_index("config_id").status
    assert set(statuses) == {"ok", "bad_gamma", "missing_signal", "bad_constraints"}
    written_partitions = [
        path.parent.name for path in Path(out, "weights").glob("config_id=*/year=*")
    ]
    assert {
        statuses[int(name.removeprefix("config_id="))] for name in written_partitions
    } == {"ok"}


def test_reruns_overwrite_only_affected_year_partitions(spark, awkward_dir, out):
    weight_store.write_weights(WEIGHTS.load(spark, awkward_dir), out)
    mtimes_before = get_file_mtimes(out)
    reruns_df = WEIGHT_RERUNS.load(spark, awkward_dir)
    first_result = backtest.replace_weight_years(reruns_df, out).toArrow()
    replaced_files = mtimes_before.items() - get_file_mtimes(out).items()
    rewritten_dirs = {
        Path(name).parent for name, _ in replaced_files if name.endswith(".parquet")
    }
    assert [directory.parent.name for directory in rewritten_dirs] == ["year=2018"]
    assert_same_rows(backtest.replace_weight_years(reruns_df, out), first_result)


def test_reads_only_year_files_from_external_optimizer_output(spark, tmp_path):
    root = tmp_path / "1999.parquet" / "runs"
    files_by_dir = {"a b": ["2017", "2018", "tmp", "20190"], "unfinished": ["tmp"]}
    for directory, names in files_by_dir.items():
        (root / directory).mkdir(parents=True)
        for name in names:
            store(root / directory / f"{name}.parquet", barrid=[name], weight=0.5)

    weights_df, incomplete_signals = weight_store.read_weight_files(spark, str(root))
    actual = [
        (row.signal_name, row.file_year, row.barrid) for row in weights_df.collect()
    ]
    assert sorted(actual) == [("a b", 2017, "2017"), ("a b", 2018, "2018")]
    assert incomplete_signals == ["unfinished"]
    single_signal_df = weight_store.read_weights(spark, str(root / "a b"))
    assert sorted(row.barrid for row in single_signal_df.collect()) == ["2017", "2018"]
    with pytest.raises(MissingInputError, match="run the backtest first"):
        weight_store.read_weights(spark, str(root / "unfinished"))


def test_workflow_resumes_from_persisted_tables(spark, awkward_dir, assets_path, out):
    with pytest.raises(MissingInputError, match="create the signal first"):
        research.run_workflow(spark, assets_path, out, steps=["backtest"])
    partial_summary = research.run_workflow(
        spark, assets_path, out, steps=["signal"]
    ).first()
    assert partial_summary.n_signal_rows > 0 and (
        partial_summary.n_weight_rows,
        partial_summary.annual_return,
    ) == (0, None)
    with pytest.raises(MissingInputError, match="run the backtest first"):
        research.run_workflow(spark, assets_path, out, steps=["portfolio_report"])

    signal_mtimes = get_file_mtimes(f"{out}/signal")
    summary_df = research.run_workflow(
        spark, assets_path, out, steps=research.STEPS[1:]
    )
    assert get_file_mtimes(f"{out}/signal") == signal_mtimes
    assert_same_rows(summary_df, run_sql(portfolios_sql.RESEARCH_WORKFLOW, awkward_dir))


def test_signal_blending_writes_trust_scores(spark, signals_path, out):
    training.blend_signals_by_trust(spark, signals_path, out)
    trust_scores = pd.read_parquet(f"{out}/trust")
    assert (
        len(trust_scores)
        and trust_scores.signal_name.is_unique
        and (trust_scores.trust > 0).all()
    )
