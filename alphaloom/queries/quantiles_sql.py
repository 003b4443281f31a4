"""DuckDB SQL reference implementations of the quantile portfolio queries."""

from alphaloom.queries.common_sql import (
    ALPHAS,
    FACTORS,
    FIVE_FACTORS,
    IN_SAMPLE,
    INDEX_RETURNS,
    compound_return,
    gauss_jordan_steps,
    mean_over_std,
    regression_table,
)
from alphaloom.queries.information_sql import IC_SUMMARY
from alphaloom.queries.signals_sql import CREATE_SIGNAL


def _buckets_sql(alphas: str, num_bins: int) -> str:
    return f"""(
        SELECT *, rank() OVER (day ORDER BY alpha) AS alpha_rank,
            greatest(count(*) OVER day - 1, 1) AS steps,
            greatest(1, ceil((alpha_rank - 1) * {num_bins} / steps))::INT AS bucket
        FROM {alphas} WINDOW day AS (PARTITION BY signal_name, date))"""


def _wide_returns_sql(alphas: str, num_bins: int) -> str:
    buckets = range(1, num_bins + 1)
    mean_exprs = ", ".join(
        f'avg("return") FILTER (bucket = {i}) AS p_{i}' for i in buckets
    )
    return f"""(
        SELECT signal_name, date, {mean_exprs}, p_{num_bins} - p_1 AS spread, avg("return") AS bmk_return
        FROM {_buckets_sql(alphas, num_bins)} GROUP BY signal_name, date)"""


def _complete_dates_sql(alphas: str, num_bins: int = 5) -> str:
    return f"(SELECT * FROM {_wide_returns_sql(alphas, num_bins)} WHERE COLUMNS(*) IS NOT NULL)"


def long_format_returns_sql(alphas: str) -> str:
    """Build SQL that unpivots the quintile, spread and benchmark returns of complete dates."""
    return_cols = ["p_1", "p_2", "p_3", "p_4", "p_5", "spread", "bmk_return"]
    return f"""(
        SELECT signal_name, date, unnest({return_cols}) AS quantile,
            unnest([{", ".join(return_cols)}]) AS "return"
        FROM {_complete_dates_sql(alphas)})"""


def performance_metrics_sql(long_returns: str, keys: str = "signal_name") -> str:
    return f"""(
        SELECT {keys}, quantile, 252 * avg(r) AS annual_return,
            sqrt(252) * stddev_samp(r) AS annual_vol, {mean_over_std("r")} AS sharpe_ratio,
            {compound_return("r")} AS total_return, count(*) AS n_obs
        FROM (SELECT *, "return" AS r FROM {long_returns}) WHERE quantile <> 'bmk_return' GROUP BY ALL)"""


_LONG_FORMAT_RETURNS = long_format_returns_sql(ALPHAS)

CREATED_SIGNAL = f"(SELECT 'created' AS signal_name, * FROM ({CREATE_SIGNAL}))"

QUANTILE_BUCKETS = f"""
    SELECT signal_name, date, barrid, alpha_rank, bucket FROM {_buckets_sql(ALPHAS, 5)}"""

LONG_SHORT_SPREAD = (
    f"SELECT signal_name, date, p_1, p_5, spread FROM {_wide_returns_sql(ALPHAS, 5)}"
)

COMPLETE_DATES = f"SELECT * FROM {_complete_dates_sql(ALPHAS, 10)}"

QUANTILE_PORTFOLIOS = f"SELECT * FROM {_complete_dates_sql(ALPHAS)}"

ATTACH_BENCHMARK = f"""
    SELECT * FROM (SELECT * EXCLUDE (bmk_return) FROM {_complete_dates_sql(ALPHAS)})
    LEFT JOIN {INDEX_RETURNS} USING (date)"""

UNPIVOT_PORTFOLIOS = f"SELECT * FROM {_LONG_FORMAT_RETURNS}"

SELECT_SERIES = (
    f"SELECT * FROM {_LONG_FORMAT_RETURNS} WHERE quantile IN ('p_1', 'p_5', 'spread')"
)

QUANTILE_CUMULATIVE_RETURNS = f"""
    SELECT *, 100 * ln(if(min("return") OVER so_far > -1, product(1 + "return") OVER so_far, NULL))
        AS cum_return
    FROM {_LONG_FORMAT_RETURNS} WINDOW so_far AS (PARTITION BY signal_name, quantile ORDER BY date)"""

PERFORMANCE_METRICS = f"SELECT * FROM {performance_metrics_sql(_LONG_FORMAT_RETURNS)}"

SORT_ROWS = f"{PERFORMANCE_METRICS} ORDER BY signal_name, quantile"

QUANTILE_REPORT = PERFORMANCE_METRICS

_LONG_FORMAT_RETURNS_BY_SAMPLE = (
    f"(SELECT *, if({IN_SAMPLE}, 'in', 'out') AS sample FROM {_LONG_FORMAT_RETURNS})"
)

QUANTILE_METRICS_BY_SAMPLE = f"SELECT * FROM {performance_metrics_sql(_LONG_FORMAT_RETURNS_BY_SAMPLE, 'signal_name, sample')}"

QUANTILE_ACTIVE_RETURNS = f"""
    SELECT signal_name, quantile, count(*) AS n_obs,
        252 * avg("return" - bmk_return) AS annual_active_return,
        sqrt(252) * stddev_samp("return" - bmk_return) AS tracking_error,
        if(tracking_error > 1e-12, annual_active_return / tracking_error, NULL) AS information_ratio
    FROM {_LONG_FORMAT_RETURNS} JOIN {_complete_dates_sql(ALPHAS)} USING (signal_name, date)
    WHERE starts_with(quantile, 'p_') GROUP BY signal_name, quantile"""

_EXCESS_RETURNS = f"""(
    SELECT *, "return" - if(quantile = 'spread', 0, rf) AS y
    FROM {_LONG_FORMAT_RETURNS} JOIN {FACTORS} USING (date)
    WHERE quantile <> 'bmk_return' AND mkt_rf + smb + hml + rmw + cma + rf IS NOT NULL)"""

QUANTILE_FACTOR_REGRESSION = f"""
    SELECT * FROM {regression_table(_EXCESS_RETURNS, "signal_name, quantile", FIVE_FACTORS)}"""

# Gibbons-Ross-Shanken (GRS) test. Regressing the constant 1 on the first k series gives a mean
# squared residual of 1 / (1 + their maximum squared Sharpe ratio). The F distribution's tail
# probability is written as a trigonometric integral and evaluated with Simpson's rule.
QUANTILE_JOINT_TEST = f"""
    WITH series AS (
        SELECT signal_name, date, unnest(range(1, 12)) AS i, unnest([
            mkt_rf, smb, hml, rmw, cma, p_1 - rf, p_2 - rf, p_3 - rf, p_4 - rf, p_5 - rf, 1]) AS x
        FROM (FROM {_complete_dates_sql(ALPHAS)} JOIN {FACTORS} USING (date) WHERE COLUMNS(*) IS NOT NULL)),
    products AS (
        SELECT signal_name, a.i, b.i AS j, sum(a.x * b.x) AS v
        FROM series a JOIN series b USING (signal_name, date) GROUP BY ALL),
    tests AS (
        SELECT signal_name, (max(v) FILTER (k = 0))::BIGINT AS n_obs,
            if(n_obs > 10, n_obs - 10, NULL) AS degrees,
            degrees / 5 * (max(v) FILTER (k = 5) / max(v) FILTER (k = 10) - 1) AS f_stat
        FROM {gauss_jordan_steps("products", "signal_name")} WHERE i = 11 AND j = 11 GROUP BY signal_name),
    angles AS (
        SELECT *, pi() / 2 - atan(sqrt(5 * f_stat / degrees)) AS tail, step / 20000 AS along,
            if(step % 20000 = 0, 1, 2 + 2 * (step % 2)) AS share
        FROM tests, range(20001) steps(step))
    SELECT signal_name, n_obs, f_stat,
        sum(share * tail * cos(tail * along) ** 4 * sin(tail * along) ** (degrees - 1))
        / sum(share * pi() / 2 * cos(pi() / 2 * along) ** 4
            * sin(pi() / 2 * along) ** (degrees - 1)) AS p_value
    FROM angles GROUP BY ALL"""

QUANTILE_COUNT_SWEEP = " UNION ALL ".join(
    f"""
    SELECT signal_name, {num_bins} AS num_bins, count(*) AS n_obs,
        252 * avg(spread) AS annual_return, sqrt(252) * stddev_samp(spread) AS annual_vol,
        {mean_over_std("spread")} AS sharpe_ratio
    FROM {_complete_dates_sql(ALPHAS, num_bins)} GROUP BY signal_name"""
    for num_bins in range(2, 11)
)

QUANTILE_TRANSITIONS = f"""
    WITH numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY signal_name ORDER BY date) AS t
        FROM {_buckets_sql(ALPHAS, 5)})
    SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY signal_name, from_bucket) AS share FROM (
        SELECT a.signal_name, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS n_moves
        FROM numbered a
        JOIN numbered b ON a.signal_name = b.signal_name AND a.barrid = b.barrid AND a.t + 1 = b.t
        GROUP BY ALL)"""

SIGNAL_SCORECARD = f"""
    SELECT signal_name, sharpe_ratio AS spread_sharpe, annual_return AS spread_annual_return,
        mean_ic, icir
    FROM (SELECT DISTINCT signal_name FROM {ALPHAS})
    LEFT JOIN ({PERFORMANCE_METRICS} WHERE quantile = 'spread') USING (signal_name)
    LEFT JOIN ({IC_SUMMARY}) USING (signal_name)"""

DECILE_RESEARCH = f"SELECT * EXCLUDE (signal_name, bmk_return) FROM {_wide_returns_sql(CREATED_SIGNAL, 10)}"
