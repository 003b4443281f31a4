"""DuckDB SQL equivalents of the signal queries."""

from alphaloom.queries.backtests_sql import optimal_weights_sql
from alphaloom.queries.common_sql import (
    ALPHAS,
    ASSETS,
    DETAILS,
    EXPOSURES,
    IN_HISTORY,
    IN_SAMPLE,
    MERGED_ASSETS,
    SIGNALS,
    TRADABLE,
    least_squares,
    mean_over_std,
    zscore,
)
from alphaloom.queries.information_sql import ICS_BY_DATE, rank_ic_sql
from alphaloom.queries.panel_sql import LOG_RETURNS


def _price_screened_sql(tradable: str, min_price: float = 5) -> str:
    return f"""(
        SELECT *, ln(if("return" > -1, 1 + "return", NULL)) AS log_return FROM (
            SELECT date, barrid, ticker, price, "return" / 100 AS "return",
                specific_risk / 100 AS specific_risk, predicted_beta
            FROM {tradable}
            QUALIFY lag(price) OVER (PARTITION BY barrid ORDER BY date) > {min_price}))"""


def _trailing_window_sql(aggregate: str, max_lag: int, min_lag: int) -> str:
    """Build a per-security trailing aggregate that is NULL without a full window of log returns."""
    frame = f"ROWS BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
    over = f"OVER (PARTITION BY barrid ORDER BY date {frame})"
    return f"if(count(log_return) {over} = {max_lag - min_lag + 1}, {aggregate} {over}, NULL)"


_TRAILING_YEAR_RETURN = _trailing_window_sql("sum(log_return)", 251, 22)

_CHARACTERISTICS = ("size", "value", "illiquidity")


def _signal_table_sql(tradable: str, signal_expr: str = _TRAILING_YEAR_RETURN) -> str:
    return f"""(
        SELECT * EXCLUDE (log_return), {zscore("signal", "date")} AS score,
            0.05 * score * specific_risk AS alpha
        FROM (SELECT *, {signal_expr} AS signal FROM {_price_screened_sql(tradable)})
        QUALIFY alpha IS NOT NULL)"""


def characteristic_signal_sql(
    name: str,
    tradable: str = TRADABLE,
    min_price: float = 5,
    ic: float = 0.05,
    details: str = DETAILS,
) -> str:
    """Build the SQL for the size, value or illiquidity signal table."""
    signal_exprs = {
        "size": "-ln(lag(cap) OVER own)",
        "value": "lag(book_equity / cap) OVER own",
        "illiquidity": "if(count(impact) OVER recent >= 40, avg(impact) OVER recent, NULL)",
    }
    return f"""(
        SELECT '{name}' AS signal_name, *, {zscore("signal", "date")} AS score,
            {ic} * score * specific_risk AS alpha
        FROM (
            SELECT date, barrid, "return", specific_risk, predicted_beta, {signal_exprs[name]} AS signal
            FROM (
                SELECT *, if(market_cap > 0, market_cap, NULL) AS cap,
                    if(price > 0 AND volume > 0, 1e6 * abs("return") / (price * volume), NULL)
                        AS impact
                FROM {_price_screened_sql(tradable, min_price)} LEFT JOIN {details} USING (date, barrid))
            WINDOW own AS (PARTITION BY barrid ORDER BY date),
                recent AS (own ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING))
        QUALIFY alpha IS NOT NULL)"""


def _alphas_and_weights_sql(tradable: str, details: str) -> str:
    subqueries = (
        characteristic_signal_sql(name, tradable, details=details)
        for name in _CHARACTERISTICS
    )
    return f"""(
        WITH alphas AS MATERIALIZED ({" UNION ALL ".join(subqueries)})
        SELECT signal_name, date, barrid, alphas.alpha, weight
        FROM alphas LEFT JOIN {optimal_weights_sql("alphas", True, True)}
            USING (signal_name, date, barrid))"""


def _tuning_candidate_sql(window: int, skip: int) -> str:
    signal_sql = _signal_table_sql(
        TRADABLE, _trailing_window_sql("sum(log_return)", window + skip - 1, skip)
    )
    return f"""
        SELECT {window} AS window_rows, {skip} AS skip_rows,
            count(early) AS in_days, avg(early) AS in_mean_ic, {mean_over_std("early")} AS in_icir,
            count(late) AS out_days, avg(late) AS out_mean_ic, {mean_over_std("late")} AS out_icir
        FROM (
            SELECT if({IN_SAMPLE}, ic, NULL) AS early, if({IN_SAMPLE}, NULL, ic) AS late
            FROM {rank_ic_sql(f"(SELECT '' AS signal_name, * FROM {signal_sql})")})"""


def _winsorized_scores_sql(n_iterations: int) -> str:
    query = f"(SELECT *, score AS raw_score FROM {_SCORES} WHERE signal IS NOT NULL)"
    for _ in range(n_iterations):
        query = f"""(
            SELECT signal_name, date, barrid, raw_score,
                {zscore("clipped", "signal_name, date")} AS score
            FROM (SELECT *, if(abs(score) > 3, 3 * sign(score), score) AS clipped FROM {query}))"""
    return query


_SCORES = f"(SELECT *, {zscore('signal', 'signal_name, date')} AS score FROM {SIGNALS})"

ROLLING_SUM = f"""
    SELECT date, barrid, {_trailing_window_sql("sum(log_return)", 229, 0)} AS rolling_sum
    FROM ({LOG_RETURNS})"""

LAG_SIGNAL = f"""
    SELECT signal_name, date, barrid,
        lag(signal, 22) OVER (PARTITION BY signal_name, barrid ORDER BY date) AS signal
    FROM {SIGNALS}"""

TRAILING_RETURN = (
    f"SELECT date, barrid, {_TRAILING_YEAR_RETURN} AS signal FROM ({LOG_RETURNS})"
)

CREATE_SIGNAL = f"SELECT * FROM {_signal_table_sql(TRADABLE)}"

SIGNAL_WRITE_QUALITY = f"""
    SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
        count(*) - count("return") AS n_null_return,
        count(predicted_beta) FILTER (specific_risk > 0) AS n_optimisable,
        count(*) FILTER (abs(score) > 4) AS n_extreme_scores,
        avg(alpha) AS mean_alpha, stddev_samp(alpha) AS std_alpha
    FROM ({CREATE_SIGNAL})"""

CUSTOM_SIGNAL = f"""
    SELECT 'reversal' AS signal_name, date, barrid, "return", signal, score, alpha
    FROM {_signal_table_sql(TRADABLE, _trailing_window_sql("-sum(log_return)", 21, 1))}
    UNION ALL
    SELECT 'low_volatility', date, barrid, "return", signal, score, alpha
    FROM {_signal_table_sql(TRADABLE, _trailing_window_sql('-stddev_samp("return")', 63, 1))}"""

_UPDATED_TRADABLE = (
    f"(SELECT * FROM {MERGED_ASSETS} WHERE {IN_HISTORY} AND in_universe)"
)

CHARACTERISTIC_SIGNALS = " UNION ALL ".join(
    f"SELECT signal_name, date, barrid, signal, score, alpha FROM {characteristic_signal_sql(name)}"
    for name in _CHARACTERISTICS
)

_TUNING_CANDIDATES = [
    _tuning_candidate_sql(window, skip)
    for window in (63, 126, 230)
    for skip in (1, 5, 22)
]

TUNE_SIGNAL = f"""
    SELECT * EXCLUDE (is_best),
        is_best AND row_number() OVER (ORDER BY is_best DESC, window_rows, skip_rows) = 1 AS chosen
    FROM (
        SELECT *, coalesce(in_icir >= max(in_icir) OVER () - 1e-9, false) AS is_best
        FROM ({" UNION ALL ".join(_TUNING_CANDIDATES)}))"""

_FIRST_RUN_DETAILS = f"(SELECT * FROM {DETAILS} WHERE date <= DATE '2019-02-28')"

REFRESH_WORKFLOW = f"""
    WITH fresh AS {_alphas_and_weights_sql(_UPDATED_TRADABLE, DETAILS)},
    stale AS {_alphas_and_weights_sql(TRADABLE, _FIRST_RUN_DETAILS)}
    SELECT signal_name, date, barrid, fresh.alpha, fresh.weight,
        stale.alpha AS old_alpha, stale.weight AS old_weight
    FROM fresh FULL JOIN stale USING (signal_name, date, barrid)"""

REFRESH_SIGNAL = f"""
    SELECT date, barrid, fresh.signal, fresh.alpha, stale.alpha AS old_alpha
    FROM {_signal_table_sql(_UPDATED_TRADABLE)} fresh
    LEFT JOIN {_signal_table_sql(TRADABLE)} stale USING (date, barrid)"""

SIGNAL_FUNNEL = f"""
    SELECT date, count(*) AS n_listed, count(*) FILTER (in_universe) AS n_in_universe,
        count(s.barrid) AS n_screened, count(signal) AS n_with_signal,
        count(signal) FILTER (s.specific_risk > 0 AND s.predicted_beta IS NOT NULL) AS n_optimisable
    FROM {ASSETS} LEFT JOIN (SELECT *, {_TRAILING_YEAR_RETURN} AS signal FROM {_price_screened_sql(TRADABLE)}) s
        USING (date, barrid)
    WHERE {IN_HISTORY} GROUP BY date"""

CROSS_SECTIONAL_ZSCORE = (
    f"SELECT signal_name, date, barrid, signal, score FROM {_SCORES}"
)

SCALE_ALPHA = f"""
    SELECT signal_name, date, barrid, signal, specific_risk, score,
        0.05 * score * specific_risk AS alpha
    FROM {_SCORES}"""

SCORE_SIGNALS = f"""
    SELECT signal_name, date, barrid, score, alpha AS scaled_alpha FROM ({SCALE_ALPHA})"""

WINSORIZED_SCORES = f"SELECT * FROM {_winsorized_scores_sql(5)}"

INDUSTRY_NEUTRAL_SCORES = f"""
    SELECT signal_name, date, barrid, industry,
        {zscore("signal", "signal_name, date, industry")} AS score
    FROM (
        SELECT s.*, coalesce(factor, 'none') AS industry
        FROM {SIGNALS} s LEFT JOIN {EXPOSURES} e ON s.barrid = e.barrid AND e.date <= s.date
            AND exposure > 0 AND starts_with(factor, 'ind_')
        WHERE signal IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY signal_name, s.date, s.barrid
            ORDER BY e.date DESC, exposure DESC, factor) = 1)"""

FACTOR_NEUTRAL_ALPHA = f"""
    WITH styled AS (
        SELECT signal_name, s.date, s.barrid, alpha AS y, predicted_beta,
            coalesce(max(exposure) FILTER (factor = 'size'), 0) AS size_exposure,
            coalesce(max(exposure) FILTER (factor = 'value'), 0) AS value_exposure
        FROM {ALPHAS} s
        ASOF LEFT JOIN (SELECT DISTINCT date FROM exposures) m ON m.date <= s.date
        LEFT JOIN {EXPOSURES} e ON e.date = m.date AND e.barrid = s.barrid
        WHERE predicted_beta IS NOT NULL GROUP BY ALL),
    fits AS (
        SELECT signal_name, date, list(coefficient ORDER BY i) AS b
        FROM {least_squares(
            "styled", "signal_name, date", ["predicted_beta", "size_exposure", "value_exposure"]
        )}
        GROUP BY ALL)
    SELECT signal_name, date, barrid,
        y - b[1] - b[2] * predicted_beta - b[3] * size_exposure - b[4] * value_exposure
            AS neutral_alpha
    FROM styled JOIN fits USING (signal_name, date)"""

COMPOSITE_SIGNAL = f"""
    SELECT date, barrid, n_signals, composite, 0.05 * composite * specific_risk / 100 AS alpha
    FROM (
        SELECT date, barrid, count(*) AS n_signals, avg(score) AS composite
        FROM {_SCORES} WHERE score IS NOT NULL GROUP BY ALL)
    LEFT JOIN {ASSETS} USING (date, barrid)"""

IC_WEIGHTED_COMPOSITE = f"""
    SELECT date, barrid, count(*) AS n_signals, sum(trust * score) / sum(trust) AS composite
    FROM {_SCORES}
    JOIN (SELECT signal_name, avg(ic) AS trust FROM {ICS_BY_DATE} WHERE {IN_SAMPLE} GROUP BY ALL)
        USING (signal_name)
    WHERE trust > 1e-9 AND score IS NOT NULL AND NOT {IN_SAMPLE} GROUP BY ALL"""
