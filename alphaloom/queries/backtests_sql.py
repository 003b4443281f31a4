"""DuckDB reference SQL for the backtest queries."""

from alphaloom.queries.common_sql import ALPHAS, RERUNS, WEIGHTS


def optimal_weights_sql(alphas: str, cash: bool, beta: bool, gamma: int = 50) -> str:
    """Build SQL that adds `weight`, orthogonalising alpha against each constraint in turn."""
    by_date = "OVER (PARTITION BY signal_name, date)"

    def demean(value: str) -> str:
        if not cash:
            return value
        mean = f"sum(v * {value}) {by_date} / sum(v) {by_date}"
        return (
            f"if(max({value}) {by_date} > min({value}) {by_date}, {value} - {mean}, 0)"
        )

    return f"""(
        SELECT *, v * (a - coalesce(b * sum(v * a * b) {by_date} / nullif(sum(v * b * b) {by_date}, 0), 0))
            / {gamma} AS weight
        FROM (
            SELECT *, 1 / specific_risk ** 2 AS v, {demean("alpha")} AS a,
                {demean("predicted_beta") if beta else 0} AS b
            FROM {alphas}
            WHERE specific_risk > 0 AND (predicted_beta IS NOT NULL OR NOT {beta})))"""


def _weights(cash: bool, beta: bool) -> str:
    return f"SELECT signal_name, date, barrid, weight FROM {optimal_weights_sql(ALPHAS, cash, beta)}"


_CONSTRAINT_SETS = {
    "none": (False, False),
    "zero_investment": (True, False),
    "zero_beta": (False, True),
    "both": (True, True),
}

MVO_UNCONSTRAINED = _weights(cash=False, beta=False)

MVO_ZERO_INVESTMENT = _weights(cash=True, beta=False)

MVO_ZERO_BETA = _weights(cash=False, beta=True)

MVO_NEUTRAL = _weights(cash=True, beta=True)

MVO_TRADING_COSTS = f"""
    WITH RECURSIVE bands AS MATERIALIZED (
        SELECT signal_name, date, barrid,
            row_number() OVER (PARTITION BY signal_name, barrid ORDER BY date) AS t,
            (alpha - 0.001) / (50 * specific_risk ** 2) AS low,
            (alpha + 0.001) / (50 * specific_risk ** 2) AS high
        FROM {ALPHAS} WHERE specific_risk > 0),
    walk AS (
        SELECT signal_name, date, barrid, t, least(greatest(0, low), high) AS weight,
            0::DOUBLE AS held
        FROM bands WHERE t = 1
        UNION ALL
        SELECT b.signal_name, b.date, b.barrid, b.t, least(greatest(w.weight, low), high), w.weight
        FROM walk w
        JOIN bands b ON b.signal_name = w.signal_name AND b.barrid = w.barrid AND b.t = w.t + 1)
    SELECT signal_name, date, barrid, weight, weight - held AS trade FROM walk"""

_WITH_BETA = f"(SELECT * FROM {ALPHAS} WHERE predicted_beta IS NOT NULL)"

BACKTEST_SETTING_SWEEP = " UNION ALL ".join(
    f"""
    SELECT signal_name, {gamma} AS gamma, '{name}' AS constraint_set, count(*) AS n_days,
        252 * avg(r) AS annual_return, sqrt(252) * stddev_samp(r) AS annual_vol,
        if(min(r) <= -1, -1, product(1 + r) - 1) AS total_return, avg(leverage) AS mean_leverage
    FROM (
        SELECT signal_name, date, coalesce(sum(weight * "return"), 0) AS r,
            sum(abs(weight)) AS leverage
        FROM {optimal_weights_sql(_WITH_BETA, *constraints, gamma)} GROUP BY ALL)
    GROUP BY signal_name"""
    for gamma in (10, 50, 250)
    for name, constraints in _CONSTRAINT_SETS.items()
)

RUN_BACKTEST = f"SELECT *, year(date)::INT AS year FROM ({MVO_NEUTRAL})"

RESUME_BACKTEST = f"""
    SELECT signal_name, year, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
        sum(abs(weight)) AS gross_weight, if(year <= 2017, 1, 2) AS attempt
    FROM ({RUN_BACKTEST}) GROUP BY signal_name, year"""

CHECK_BACKTEST_CONFIGS = """
    SELECT config_id, name AS signal_name, number AS gamma,
        list_contains(items, '"ZeroBeta"') AS zero_beta,
        list_contains(items, '"ZeroInvestment"') AS zero_investment,
        CASE WHEN number IS NULL OR number < 1 THEN 'bad_gamma'
            WHEN name NOT IN (SELECT signal_name FROM signals) THEN 'missing_signal'
            WHEN json_type(parsed) <> 'ARRAY'
                OR NOT list_has_all(['"ZeroBeta"', '"ZeroInvestment"'], items)
                THEN 'bad_constraints'
            ELSE 'ok' END AS status
    FROM (
        SELECT config_id, coalesce(signal_name, 'my_first_signal') AS name,
            if(regexp_full_match(coalesce(gamma, '50'), ' *[+-]?[0-9]{1,18} *'),
                coalesce(gamma, '50'), NULL)::BIGINT AS number,
            if(json_valid(constraints_json), constraints_json, '[]') AS parsed,
            json_extract(parsed, '$[*]')::VARCHAR[] AS items
        FROM backtest_configs)"""

CONFIGURED_BACKTESTS = " UNION ALL ".join(
    f"""
    SELECT config_id, date, barrid, weight / gamma AS weight
    FROM {optimal_weights_sql(ALPHAS, cash, beta, 1)} JOIN ({CHECK_BACKTEST_CONFIGS}) USING (signal_name)
    WHERE status = 'ok' AND zero_investment = {cash} AND zero_beta = {beta}"""
    for cash, beta in _CONSTRAINT_SETS.values()
)

READ_WEIGHTS = f"SELECT * FROM {WEIGHTS}"

WRITE_WEIGHTS = f"SELECT *, year(date)::INT AS year FROM {WEIGHTS}"

READ_WEIGHT_FILES = f"""
    SELECT signal_name, file_name[:4]::INT AS file_year, date, barrid, weight
    FROM {RERUNS} WHERE file_name GLOB '[0-9][0-9][0-9][0-9].parquet'"""

REPLACE_WEIGHT_YEARS = f"""
    WITH finished AS (
        SELECT signal_name, date, barrid, weight, year(date)::INT AS year FROM {RERUNS}
        WHERE file_name = printf('%04d.parquet', year(date)))
    SELECT *, 'stored' AS origin FROM ({WRITE_WEIGHTS}) ANTI JOIN finished USING (signal_name, year)
    UNION ALL SELECT *, 'rerun' FROM finished"""
