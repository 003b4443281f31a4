"""Generate a small synthetic dataset covering edge cases and data quality issues."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations_with_replacement
from pathlib import Path

from alphaloom.sources import tables
from tests.support import day, write_table

# IDs that differ only in case or whitespace, plus two whose sort order is reversed in UTF-16.
SECURITIES = ["", " A", "A", "a", "B", "C", "D", "E", "F", "G", "H", "é", "ｚ", "𝔘"]
SIGNAL_NAMES = ["", "2017", "a/b, 5%", "Case", "case ", "予測" * 150]
FACTORS = ["ind_a", "ind_b", "market", "size", "value"]
MODEL_DAYS = [-45, -30, -15, 0, 20]
HISTORY_DAYS = range(-300, 45)
SIGNAL_DAYS = range(-50, 25)
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]


def write_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    generators = [
        (tables.ASSETS, _generate_assets),
        (tables.ASSET_UPDATES, _generate_updates),
        (tables.SIGNALS, _generate_signals),
        (tables.WEIGHTS, _weights),
        (tables.WEIGHT_RERUNS, _generate_reruns),
        (tables.EXPOSURES, _generate_exposures),
        (tables.FACTOR_COV, _generate_factor_cov),
        (tables.FACTORS, _generate_factors),
        (tables.INDEX_RETURNS, _generate_index_returns),
        (tables.BACKTEST_CONFIGS, _generate_configs),
        (tables.ASSET_DETAILS, _generate_details),
    ]
    for table, generate_rows in generators:
        rows = list(generate_rows(rng))
        if table.has_copies:
            rows += rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        write_table(output_dir, table, rows)


def write_null_tables(output_dir: Path) -> None:
    """Write one row per table, with every nullable column set to null."""
    defaults = {
        "date": day(0),
        "update_id": 1,
        "config_id": 1,
        "received_at": datetime(2018, 1, 2),
    }
    for table in vars(tables).values():
        if isinstance(table, tables.Table) and table is not tables.MERGED_ASSETS:
            required = {*table.key, "received_at"}
            row = tuple(
                defaults.get(name, "x") if name in required else None
                for name in table.types
            )
            write_table(output_dir, table, [row])


def _maybe_corrupt(
    rng: random.Random, value: float, error_rate: float = 0.03
) -> float | None:
    return rng.choice(INVALID_VALUES) if rng.random() < error_rate else value


def _generate_market_data(rng: random.Random, error_rate: float) -> tuple:
    price = (
        rng.choice([5.0, 4.0, 0.0, -3.0, None])
        if rng.random() < error_rate
        else rng.uniform(6, 90)
    )
    return_pct = (
        rng.choice([-100.0, -140.0, 9e5])
        if rng.random() < error_rate
        else rng.gauss(0, 2)
    )
    risk = rng.choice([0.0, -1.0]) if rng.random() < 0.02 else rng.uniform(15, 60)
    return (
        rng.choice([None, "", " pad ", "tickér"]),
        price,
        _maybe_corrupt(rng, round(return_pct, 1), error_rate),
        _maybe_corrupt(rng, risk),
        _maybe_corrupt(rng, round(rng.gauss(1, 0.3), 2)),
        rng.choice([None, False]) if rng.random() < 0.02 else True,
    )


def _generate_assets(rng):
    for index, security in enumerate(SECURITIES):
        for day_offset in HISTORY_DAYS if index != 4 else range(10, 13):
            if rng.random() < 0.98:
                yield day(day_offset), security, *_generate_market_data(
                    rng, 0.02 if index in (1, 5) else 0
                )
    for boundary_date in (
        "1970-01-01",
        "1995-12-31",
        "1996-01-01",
        "2024-12-31",
        "2025-01-01",
    ):
        yield date.fromisoformat(boundary_date), "D", "EDGE", 9.0, 1.0, 20.0, 1.0, True


def _generate_details(rng):
    for index, security in enumerate([*SECURITIES[1:], "UNLISTED"]):
        for day_offset in HISTORY_DAYS:
            if rng.random() < 0.95 and not (index == 2 and -40 < day_offset < -5):
                market_cap = rng.choice(
                    [0.0, -1.0] + [rng.uniform(1, 2) * 3**index] * 98
                )
                volume = (
                    rng.choice([0, -1, None])
                    if rng.random() < 0.1
                    else rng.randrange(10**5)
                )
                book_value = None if index == 5 else rng.gauss(0.5, 0.4) * 3**index
                yield day(day_offset), security, _maybe_corrupt(
                    rng, market_cap
                ), volume, _maybe_corrupt(rng, book_value)


def _generate_updates(rng):
    for update_id in rng.sample(range(10_000), 200):
        received_at = datetime(2018, 2, 10, 22) + timedelta(
            minutes=30 * rng.randrange(8)
        )
        operation = rng.choice(
            ["upsert"] * 8 + ["delete"] * 3 + [None, "", "UPSERT", "delete "]
        )
        record_date = (
            None
            if rng.random() < 0.05
            else day(rng.choice([-280, -3, 0, 39, 40, 44, 45, 46]))
        )
        security = rng.choice([*SECURITIES[:9], "NEW", None])
        yield update_id, received_at, operation, record_date, security, *_generate_market_data(
            rng, 0.03
        ), "note"


def _generate_signals(rng):
    common_factor = {(n, s): rng.gauss(0, 1) for n in SIGNAL_DAYS for s in SECURITIES}
    for index, name in enumerate(SIGNAL_NAMES):
        for day_offset in SIGNAL_DAYS if index != 5 else range(1, 9):
            n_securities = {3: 1, 4: 2, 5: 3, 6: 0}.get(
                day_offset % 20, rng.randrange(9, 15)
            )
            for security in rng.sample(SECURITIES, n_securities):
                value = [1, -1, 0, 0.9, 0, 1][index] * common_factor[
                    day_offset, security
                ] + rng.gauss(0, 0.5)
                value = [
                    value,
                    250_000 + value,
                    round(value),
                    value,
                    value**5,
                    value,
                ][index]
                alpha = round(0.01 * (value - 250_000 * (index == 1)), 4)
                if day_offset % 20 == 7:
                    value = alpha = 0.1
                beta = {8: 1.1, 9: 0.0}.get(
                    day_offset % 20, round(rng.gauss(1, 0.3), 2)
                )
                asset_return = (
                    0.0 if day_offset % 20 == 10 else round(rng.gauss(0, 0.02), 2)
                )
                asset_return = -4.0 if (index, day_offset) == (3, 12) else asset_return
                risk = (
                    rng.choice([0.0, -0.1])
                    if rng.random() < 0.02
                    else rng.uniform(0.1, 0.6)
                )
                values = (asset_return, risk, beta, value, alpha)
                yield name, day(day_offset), security, *(
                    _maybe_corrupt(rng, v) for v in values
                )
    yield "no alpha", day(0), "A", 0.01, 0.2, 1.0, 1.0, math.nan
    yield "one row", day(0), "A", None, 0.2, None, 3.0, 0.01


def _weights(rng):
    for name, day_offsets in zip(
        SIGNAL_NAMES, [range(-270, 40), range(-40, 20), range(-9, 0), range(1, 2)]
    ):
        for day_offset in day_offsets:
            for security in rng.sample([*SECURITIES, "UNLISTED"], rng.randrange(1, 13)):
                stddev = 30 if name == "2017" and day_offset > -5 else 0.02
                weight = rng.choice([0.0, round(rng.gauss(0, stddev), 4)] * 2 + [0.01])
                yield name, day(day_offset), security, _maybe_corrupt(
                    rng, weight, 1 if day_offset == -7 else 0.03
                )


def _generate_reruns(rng):
    invalid_file_names = [
        "2018.parquet\n",
        "２０１８.parquet",
        "../2018.parquet",
        "",
        "_x",
        "y" * 300,
    ]
    files_by_signal = {
        "": ["2018.parquet", "0000.parquet", *invalid_file_names],
        SIGNAL_NAMES[5]: ["2017.parquet", "2018.parquet"],
        "Case": ["tmp.parquet", "20190.parquet", "2018.parquet.bak", "2017.PARQUET"],
    }
    for name, file_names in files_by_signal.items():
        for file_name in file_names:
            for day_offset in range(-2, 3):
                yield name, day(day_offset), rng.choice(SECURITIES), _maybe_corrupt(
                    rng, 0.5, 0.2
                ), file_name


def _generate_exposures(rng):
    for day_offset in MODEL_DAYS:
        for security in rng.sample(SECURITIES[1:], 11):
            industry_exposures = rng.choice(
                [(1.0, 0.0), (0.0, 1.0), (0.5, 0.5), (0.3, 0.7)]
            )
            exposures = [*industry_exposures, 1.0, rng.gauss(0, 1), rng.gauss(0, 1)]
            for factor, exposure in zip([*FACTORS, "unpriced"], [*exposures, 2.0]):
                if rng.random() < 0.9:
                    yield day(day_offset), security, factor, _maybe_corrupt(
                        rng, exposure
                    )


def _generate_factor_cov(rng):
    for day_offset in [*MODEL_DAYS[:-1], 10]:
        for factor_a, factor_b in combinations_with_replacement(FACTORS, 2):
            covariance = (
                0.04
                if factor_a == factor_b
                else _maybe_corrupt(rng, rng.uniform(-0.005, 0.005), 0.2)
            )
            yield day(day_offset), factor_a, factor_b, covariance
        yield day(day_offset), "value", "size", 9.0


def _generate_factors(rng):
    for day_offset in HISTORY_DAYS[:-10]:
        if day_offset % 31:
            yield day(day_offset), *(
                _maybe_corrupt(rng, rng.gauss(0, 0.01), 0.01) for _ in range(6)
            )


def _generate_index_returns(rng):
    return (
        (day(n), _maybe_corrupt(rng, rng.gauss(0, 0.01)))
        for n in HISTORY_DAYS
        if n % 29
    )


def _generate_configs(rng):
    gammas = [
        None,
        "",
        " 75 ",
        "+20",
        "-10",
        "0",
        "050",
        "12.5",
        "9" * 18,
        "9" * 19,
        "5\n",
        "５",
    ]
    constraints = [
        None,
        "",
        "null",
        "[1]",
        "['ZeroBeta']",
        '["ZeroBeta",',
        '["zerobeta"]',
    ]
    constraints += [
        '["ZeroBeta"]',
        '["ZeroInvestment"]',
        ' ["ZeroInvestment",\n"ZeroBeta"]',
    ] * 3
    for config_id in range(60):
        name = rng.choice([*SIGNAL_NAMES, "no alpha", "one row", "absent", None])
        yield config_id, name, rng.choice(gammas), rng.choice(constraints)
