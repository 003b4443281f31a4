"""Command-line interface with one subcommand per job. See `python -m alphaloom --help`."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import NEUTRALITY_CONSTRAINTS
from alphaloom.errors import InputError
from alphaloom.functions.calendar import SAMPLES
from alphaloom.jobs import (
    backtest,
    maintenance,
    positions,
    refresh,
    research,
    risk,
    training,
    tuning,
)
from alphaloom.jobs.benchmark import run_benchmark
from alphaloom.jobs.evidence import run_robust_loadings, run_signal_tests
from alphaloom.jobs.fund import run_combined_fund
from alphaloom.jobs.portfolio_report import run_portfolio_report
from alphaloom.jobs.quantile_report import run_quantile_report
from alphaloom.jobs.signal_creation import run_create_signal
from alphaloom.operators import characteristics, signals
from alphaloom.operators.quantiles import BIN_CHOICES
from alphaloom.session import build_session
from alphaloom.streaming.runner import STREAMS, run_live_signal, run_stream

# Command name -> (job function, result table to print, or None if the job returns one DataFrame).
_COMMANDS = {
    "create-signal": (run_create_signal, None),
    "quantile-report": (run_quantile_report, "scorecard"),
    "backtest": (backtest.run_backtest, None),
    "portfolio-report": (run_portfolio_report, "summary"),
    "workflow": (research.run_workflow, None),
    "decile-research": (research.run_decile_research, "signal_stats"),
    "tune-signal": (tuning.tune_signal, None),
    "test-signals": (run_signal_tests, "significance"),
    "robust-loadings": (run_robust_loadings, None),
    "benchmark": (run_benchmark, "daily_returns"),
    "resume-backtest": (backtest.resume_backtest, None),
    "configured-backtests": (backtest.run_configured_backtests, "configs"),
    "limited-backtest": (backtest.run_limited_backtest, "unconverged"),
    "active-backtest": (backtest.run_active_backtest, "unconverged"),
    "rebalancing-backtest": (backtest.run_rebalancing_backtest, None),
    "costed-backtest": (backtest.run_costed_backtest, "unconverged"),
    "combine-portfolios": (run_combined_fund, "daily"),
    "stress-test": (risk.run_stress_test, None),
    "value-at-risk": (risk.run_value_at_risk, None),
    "store-by-security": (positions.store_by_security, "weights"),
    "position-histories": (positions.run_position_histories, None),
    "merge-updates": (maintenance.merge_asset_updates, "quarantine"),
    "build-signal": (maintenance.build_signal, None),
    "refresh-signal": (maintenance.refresh_signal, None),
    "build-workflow": (refresh.build_workflow, "weights"),
    "refresh-workflow": (refresh.refresh_workflow, "weights"),
    "train-forecaster": (training.train_forecaster, None),
    "fit-risk-model": (training.run_fit_risk_model, "security_risk"),
    "stream": (run_stream, None),
    "live-signal": (run_live_signal, None),
}

_BUILT_IN_SIGNALS = {
    "trailing_return": signals.trailing_return,
    "reversal": signals.reversal,
    "low_volatility": signals.low_volatility,
    "size": characteristics.size,
    "value": characteristics.value,
    "illiquidity": characteristics.illiquidity,
}


def signal_step(name: str) -> signals.SignalStep:
    """Resolve a built-in signal step by name, or a custom one given as `module:function`."""
    try:
        return _BUILT_IN_SIGNALS.get(name) or pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot find signal step {name}: {error}"
        ) from None


# argparse settings for job parameters other than paths and names.
_OPTIONS = {
    "start": {"type": date.fromisoformat, "help": "first date to load"},
    "end": {"type": date.fromisoformat, "help": "last date to load"},
    "cutoff": {"type": date.fromisoformat, "help": "last in-sample date"},
    "details_through": {
        "type": date.fromisoformat,
        "help": "last date of details to use",
    },
    "details_since": {
        "type": date.fromisoformat,
        "help": "first date of new or corrected details",
    },
    "sample": {"choices": SAMPLES},
    "signal": {
        "type": signal_step,
        "help": f"{', '.join(_BUILT_IN_SIGNALS)} or module:function",
    },
    "columns": {"nargs": "*", "help": "further columns that the signal needs"},
    "further_columns": {
        "help": "further columns with their types, such as 'volume long'"
    },
    "min_price": {"type": float, "help": "the previous price must be above this"},
    "ic": {"type": float, "help": "assumed information coefficient"},
    "lookback": {"type": int, "help": "earlier rows that the signal needs"},
    "windows": {"nargs": "+", "type": int, "help": "numbers of rows to sum"},
    "skips": {"nargs": "+", "type": int, "help": "numbers of latest rows to leave out"},
    "num_bins": {
        "type": int,
        "choices": BIN_CHOICES,
        "help": "number of quantile portfolios",
    },
    "level": {"type": float, "help": "accepted chance of passing any worthless signal"},
    "gamma": {"type": float, "help": "risk aversion"},
    "trade_aversion": {"type": float, "help": "weight of market impact"},
    "cost": {"type": float, "help": "cost per unit traded"},
    "window": {"type": int, "help": "past dates that show a portfolio's risk"},
    "crisis_correlation": {
        "type": float,
        "help": "between the market and each industry",
    },
    "min_eigenvalue": {"type": float, "help": "of the repaired correlations"},
    "scenarios": {"type": int, "help": "past dates to replay"},
    "tail": {"type": int, "help": "worst scenarios that make up the tail"},
    "n_buckets": {"type": int, "help": "files per table"},
    "constraints": {"nargs": "*", "choices": NEUTRALITY_CONSTRAINTS},
    "limit": {"type": float, "help": "largest position, as a share of capital"},
    "max_steps": {"type": int, "help": "give up on a date after this many steps"},
    "last_year": {"type": int, "help": "stop after this year"},
    "steps": {"nargs": "+", "choices": research.STEPS},
    "kind": {"choices": training.FORECASTERS},
    "keep_others": {"action": argparse.BooleanOptionalAction},
    "report_quality": {"action": argparse.BooleanOptionalAction},
    "stream": {"choices": STREAMS},
    "files_per_batch": {"type": int},
    "interval": {"help": "keep following the source, for example every '1 minute'"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(
        "alphaloom", description="Equity signal research on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as 'local[8]'")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, _) in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = _OPTIONS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **arg_options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    job, display_table = _COMMANDS[arguments.pop("command")]
    master = arguments.pop("master")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = job(spark or build_session(master), **arguments)
    except InputError as error:
        print(f"alphaloom: {error}", file=sys.stderr)
        return 1
    display_df: DataFrame = result[display_table] if display_table else result
    display_df.show()
    return 0
