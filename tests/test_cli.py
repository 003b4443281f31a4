import pandas as pd
import pytest

from alphaloom.cli import build_parser, main
from alphaloom.operators.signals import reversal
from alphaloom.queries.information_sql import IC_BREAKS
from alphaloom.queries.quantiles_sql import QUANTILE_JOINT_TEST
from alphaloom.sources.tables import ASSET_DETAILS, ASSETS, FACTORS, SIGNALS, WEIGHTS
from tests.support import assert_same_rows, day, run_sql


def test_create_signal_and_backtest_commands(spark, awkward_dir, tmp_path, capsys):
    signal_path = f"{tmp_path}/signal"
    weights_path = f"{tmp_path}/weights"
    options = ["--signal", "reversal", "--end", "2018-01-05"]
    assert (
        main(
            ["create-signal", ASSETS.path_in(awkward_dir), signal_path, *options], spark
        )
        == 0
    )
    assert (
        main(
            ["backtest", signal_path, weights_path, "--constraints", "ZeroInvestment"],
            spark,
        )
        == 0
    )
    assert "my_first_signal" in capsys.readouterr().out
    net_exposure = pd.read_parquet(weights_path).groupby("date").weight.sum()
    assert net_exposure.index.max() == day(4) and net_exposure.abs().max() < 1e-15


def test_workflow_command_with_extra_column_and_custom_options(
    spark, awkward_dir, tmp_path, capsys
):
    command = [
        "workflow",
        ASSETS.path_in(awkward_dir),
        str(tmp_path),
        "--signal",
        "size",
    ]
    command += [
        "--details-path",
        ASSET_DETAILS.path_in(awkward_dir),
        "--start",
        "2017-12-01",
    ]
    command += [
        "--min-price",
        "10",
        "--ic",
        "0.03",
        "--sample",
        "out",
        "--cutoff",
        "2018-01-11",
    ]
    assert main([*command, "--columns", "no_such_column"], spark) == 1
    assert "has no column no_such_column" in capsys.readouterr().err
    assert main([*command, "--columns", "market_cap"], spark) == 0
    signal = pd.read_parquet(tmp_path / "signal")
    assert signal.date.min() == day(-29) and signal.market_cap.notna().any()
    assert signal.alpha.to_numpy() == pytest.approx(
        0.03 * signal.score * signal.specific_risk
    )
    for report in ("quantile_report", "portfolio_report"):
        assert pd.read_parquet(tmp_path / report / "coverage").first_date[0] == day(11)


def test_signal_testing_and_robust_loadings_commands(
    spark, awkward_dir, tmp_path, capsys
):
    command = [
        "test-signals",
        SIGNALS.path_in(awkward_dir),
        str(tmp_path),
        "--level",
        "0.1",
    ]
    assert main([*command, "--factors-path", FACTORS.path_in(awkward_dir)], spark) == 0
    assert "adjusted_p" in capsys.readouterr().out
    for name, statement in {
        "breaks": IC_BREAKS,
        "joint_test": QUANTILE_JOINT_TEST,
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), run_sql(statement, awkward_dir)
        )
    paths = ASSETS.path_in(awkward_dir), FACTORS.path_in(awkward_dir)
    assert main(["robust-loadings", *paths, str(tmp_path)], spark) == 1
    assert main(["robust-loadings", *paths, f"{tmp_path}/loadings"], spark) == 0


def test_stream_command(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(["stream", "turnover", WEIGHTS.path_in(awkward_dir), str(tmp_path)], spark)
        == 0
    )
    assert "two_sided_turnover" in capsys.readouterr().out


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["backtest", f"{tmp_path}/absent", f"{tmp_path}/weights"], spark) == 1
    assert "create the signal first" in capsys.readouterr().err


def test_signal_option_accepts_import_path():
    command = ["workflow", "assets", "out", "--signal"]
    args = build_parser().parse_args([*command, "alphaloom.operators.signals:reversal"])
    assert args.signal is reversal
    with pytest.raises(SystemExit):
        build_parser().parse_args([*command, "nowhere:nothing"])
