"""DuckDB SQL reference implementations of the portfolio queries."""

from alphaloom.queries.backtests_sql import optimal_weights_sql
from alphaloom.queries.common_sql import (
    ASSETS,
    DETAILS,
    EXPOSURES,
    FACTOR_COV,
    FACTORS,
    FIVE_FACTORS,
    IN_HISTORY,
    INDEX_RETURNS,
    SIGNALS,
    TRADABLE,
    WEIGHTS,
    with_sample_labels,
    compound_return,
    gauss_jordan_steps,
    mean_over_std,
    regression_table,
)
from alphaloom.queries.information_sql import rank_ic_sql
from alphaloom.queries.quantiles_sql import (
    CREATED_SIGNAL,
    long_format_returns_sql,
    performance_metrics_sql,
)
from alphaloom.queries.signals_sql import characteristic_signal_sql


def _holdings_sql(weights: str, keys: str = "signal_name") -> str:
    return f"""(
        SELECT w.*, a."return" / 100 AS "return", a.specific_risk / 100 AS risk,
            a.predicted_beta AS beta, lag(weight) OVER own AS held, lag(date) OVER own AS held_on
        FROM {weights} w LEFT JOIN {ASSETS} a USING (date, barrid)
        WINDOW own AS (PARTITION BY {keys}, barrid ORDER BY date))"""


def _book(weights: str, keys: str = "signal_name") -> str:
    """Build SQL for each portfolio's daily return `r`, leverage, turnover, NAV and drawdown."""
    return f"""(
        SELECT *, if(worth IS NULL, -1, worth / max(worth) OVER so_far - 1) AS drawdown,
            if(count(*) OVER last_year = 252, avg(turnover) OVER last_year, NULL) AS rolling,
            row_number() OVER so_far AS t, lead(date) OVER so_far AS next_date
        FROM (
            SELECT *, if(min(r) OVER so_far > -1, product(1 + r) OVER so_far, NULL) AS worth
            FROM (
                SELECT {keys}, date, coalesce(sum(weight * "return"), 0) AS r,
                    coalesce(sum(abs(weight)), 0) AS leverage,
                    coalesce(sum(abs(weight - held)), 0) AS turnover
                FROM {_holdings_sql(weights, keys)} GROUP BY ALL)
            WINDOW so_far AS (PARTITION BY {keys} ORDER BY date))
        WINDOW so_far AS (PARTITION BY {keys} ORDER BY date),
            last_year AS (PARTITION BY {keys} ORDER BY date ROWS 251 PRECEDING))"""


def _drawdown_episodes_sql(daily_stats: str, keys: str) -> str:
    """Build SQL for the dates in drawdown, giving consecutive dates one episode ID (`spell`)."""
    return f"""(
        SELECT *, t - row_number() OVER (PARTITION BY {keys} ORDER BY date) AS spell
        FROM {daily_stats} WHERE drawdown < -1e-12)"""


def _summary_sql(weights: str, signals: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT signal_name, {_RETURN_FIGURES}, min(drawdown) AS max_drawdown,
                avg(leverage) AS mean_leverage, avg(turnover) AS mean_turnover
            FROM {_book(weights)} GROUP BY signal_name)
        LEFT JOIN (
            SELECT signal_name, avg(ic) AS mean_ic, {mean_over_std("ic")} AS icir
            FROM {rank_ic_sql(signals)} GROUP BY ALL) USING (signal_name))"""


_RETURN_FIGURES = f"""
    count(*) AS n_days, 252 * avg(r) AS annual_return, sqrt(252) * stddev_samp(r) AS annual_vol,
    sqrt(252) * {mean_over_std("r")} AS annual_sharpe, {compound_return("r")} AS total_return"""

_HOLDINGS = _holdings_sql(WEIGHTS)

DAILY_BOOK = _book(WEIGHTS)

_SAMPLE_BOOK = _book(with_sample_labels(WEIGHTS), "signal_name, sample")

ALIGN_WEIGHT_RETURNS = (
    f'SELECT signal_name, date, barrid, weight, "return" FROM {_HOLDINGS}'
)

PORTFOLIO_RETURNS = f"""
    SELECT signal_name, date, coalesce(sum(weight * h."return"), 0) AS "return",
        coalesce(sum(held * h."return"), 0) AS lagged_return, count(*) AS n_holdings,
        count(*) - count(h."return") AS n_unmatched
    FROM {_HOLDINGS} h GROUP BY ALL"""

PORTFOLIO_CUMULATIVE_RETURNS = f"""
    SELECT signal_name, date, r AS "return", 100 * ln(worth) AS cum_return FROM {DAILY_BOOK}"""

PORTFOLIO_DRAWDOWN = f"""
    SELECT signal_name, date, 100 * ln(worth) AS cum_return, drawdown FROM {DAILY_BOOK}"""

DRAWDOWN = f"""
    SELECT signal_name, date, r AS "return", sample, 100 * ln(worth) AS cum_return, drawdown
    FROM {_SAMPLE_BOOK}"""

RETURNS_SUMMARY = (
    f"SELECT signal_name, sample, {_RETURN_FIGURES} FROM {_SAMPLE_BOOK} GROUP BY ALL"
)

DRAWDOWN_SUMMARY = f"""
    WITH book AS {_SAMPLE_BOOK},
    lengths AS (
        SELECT signal_name, sample, max(n) AS longest FROM (
            SELECT signal_name, sample, spell, count(*) AS n
            FROM {_drawdown_episodes_sql("book", "signal_name, sample")} GROUP BY ALL)
        GROUP BY ALL)
    SELECT signal_name, sample, count(*) AS n_days, avg(drawdown) AS mean_drawdown,
        min(drawdown) AS max_drawdown, arg_max(drawdown, date) AS latest_drawdown,
        coalesce(max(longest), 0) AS longest_days
    FROM book LEFT JOIN lengths USING (signal_name, sample) GROUP BY ALL"""

DRAWDOWN_EPISODES = f"""
    SELECT signal_name, min(date) AS start_date,
        min(date) FILTER (drawdown <= lowest + 1e-12) AS trough_date,
        last(next_date ORDER BY date) AS recovery_date, count(*) AS n_days, min(drawdown) AS depth
    FROM (
        SELECT *, min(drawdown) OVER (PARTITION BY signal_name, spell) AS lowest
        FROM {_drawdown_episodes_sql(DAILY_BOOK, "signal_name")})
    GROUP BY signal_name, spell"""

CALENDAR_RETURNS = f"""
    SELECT signal_name, period, count(*) AS n_days, {compound_return("r")} AS total_return,
        sqrt(252) * stddev_samp(r) AS annual_vol
    FROM (
        SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y')]) AS period
        FROM {DAILY_BOOK})
    GROUP BY ALL"""

ROLLING_PERFORMANCE = f"""
    SELECT a.signal_name, a.date, 252 * avg(b.r) AS annual_return,
        sqrt(252) * stddev_samp(b.r) AS annual_vol, sqrt(252) * {mean_over_std("b.r")} AS annual_sharpe
    FROM {DAILY_BOOK} a
    JOIN {DAILY_BOOK} b ON a.signal_name = b.signal_name AND b.t BETWEEN a.t - 251 AND a.t
    WHERE a.t >= 252 GROUP BY ALL"""

ACTIVE_PERFORMANCE = f"""
    SELECT signal_name, count(*) AS n_days, 252 * avg(r - bmk_return) AS annual_active_return,
        sqrt(252) * stddev_samp(r - bmk_return) AS tracking_error,
        if(tracking_error > 1e-12, annual_active_return / tracking_error, NULL)
            AS information_ratio,
        if(max(bmk_return) > min(bmk_return), covar_pop(r, bmk_return) / var_pop(bmk_return), NULL)
            AS beta
    FROM {DAILY_BOOK} JOIN {INDEX_RETURNS} USING (date)
    WHERE bmk_return IS NOT NULL GROUP BY signal_name"""

NET_RETURNS_AFTER_COSTS = f"""
    WITH book AS {DAILY_BOOK},
    trades AS (
        SELECT signal_name, date, barrid, abs(sum(weight)) AS size FROM (
            SELECT * FROM {WEIGHTS} UNION ALL
            SELECT signal_name, next_date, barrid, -weight
            FROM {WEIGHTS} JOIN book USING (signal_name, date))
        GROUP BY ALL)
    SELECT signal_name, date, r AS gross_return, coalesce(sum(size), 0) AS traded,
        r - 0.001 * traded AS net_return
    FROM book JOIN trades USING (signal_name, date) GROUP BY signal_name, date, r"""

TOP_CONTRIBUTORS = f"""
    SELECT signal_name, year, side,
        (row_number() OVER (
            PARTITION BY signal_name, year, side
            ORDER BY round(contribution, 12) * if(side = 'best', -1, 1), barrid))::INT AS place,
        barrid, contribution, n_days
    FROM (
        SELECT *, unnest(['best', 'worst']) AS side FROM (
            SELECT signal_name, year(date)::INT AS year, barrid,
                sum(weight * "return") AS contribution, count(*) AS n_days
            FROM {_HOLDINGS} WHERE weight * "return" IS NOT NULL GROUP BY ALL))
    QUALIFY place <= 10"""

LEVERAGE = f"SELECT signal_name, date, leverage FROM {DAILY_BOOK}"

DAILY_LEVERAGE = f"""
    SELECT signal_name, date, coalesce(sum(abs(weight)), 0) AS leverage,
        coalesce(sum(weight) FILTER (weight > 0), 0) AS long_weight,
        coalesce(sum(weight) FILTER (weight < 0), 0) AS short_weight,
        count(*) FILTER (weight > 0) AS n_long, count(*) FILTER (weight < 0) AS n_short
    FROM {WEIGHTS} GROUP BY ALL"""

LEVERAGE_SUMMARY = f"""
    SELECT signal_name, sample, count(*) AS n_days, avg(leverage) AS mean_leverage,
        stddev_samp(leverage) AS std_leverage, min(leverage) AS min_leverage,
        max(leverage) AS max_leverage
    FROM {_SAMPLE_BOOK} GROUP BY ALL"""

WEIGHT_CHANGES = f"""
    SELECT signal_name, date, barrid, weight, held_on AS previous_date, weight - held AS diff
    FROM {_HOLDINGS}"""

DAILY_TURNOVER = (
    f"SELECT signal_name, date, turnover AS two_sided_turnover FROM {DAILY_BOOK}"
)

ROLLING_TURNOVER = f"""
    SELECT signal_name, date, turnover AS two_sided_turnover, rolling AS rolling_turnover
    FROM {DAILY_BOOK}"""

TURNOVER_SUMMARY = f"""
    SELECT signal_name, sample, count(*) AS n_days, avg(turnover) AS mean_turnover,
        min(turnover) AS min_turnover, max(turnover) AS max_turnover, avg(rolling) AS mean_rolling,
        min(rolling) AS min_rolling, max(rolling) AS max_rolling
    FROM {_SAMPLE_BOOK} GROUP BY ALL"""

CONSTRAINT_AUDIT = f"""
    SELECT signal_name, date, coalesce(sum(abs(weight)), 0) AS leverage,
        coalesce(sum(weight), 0) AS net_weight, coalesce(sum(weight * beta), 0) AS net_beta,
        count(*) FILTER (weight <> 0 AND beta IS NULL) AS n_without_beta,
        abs(net_weight) <= 0.001 * leverage AS zero_investment,
        abs(net_beta) <= 0.001 * leverage AS zero_beta
    FROM {_HOLDINGS} GROUP BY signal_name, date"""


def _factor_exposures_sql(model_table: str) -> str:
    return f"""
        SELECT signal_name, w.date, factor, m.date AS model_date,
            sum(weight * exposure) AS exposure, count(*) AS n_holdings
        FROM {WEIGHTS} w
        ASOF JOIN (SELECT DISTINCT date FROM {model_table}) m ON m.date <= w.date
        JOIN {EXPOSURES} e ON e.date = m.date AND e.barrid = w.barrid
        WHERE weight IS NOT NULL AND e.exposure IS NOT NULL GROUP BY ALL"""


PORTFOLIO_FACTOR_EXPOSURES = _factor_exposures_sql("exposures")

PORTFOLIO_RISK_FORECAST = f"""
    WITH held AS ({_factor_exposures_sql("factor_cov")}),
    common AS (
        SELECT signal_name, a.date, sum(a.exposure * b.exposure * covariance) AS variance
        FROM held a JOIN held b USING (signal_name, date)
        JOIN {FACTOR_COV} f ON f.date = a.model_date
            AND factor_1 = least(a.factor, b.factor) AND factor_2 = greatest(a.factor, b.factor)
        GROUP BY ALL),
    own AS (
        SELECT signal_name, date, sum((weight * risk) ** 2) FILTER (risk > 0) AS variance
        FROM {_HOLDINGS} GROUP BY ALL)
    SELECT signal_name, date, coalesce(common.variance, 0) AS factor_variance,
        coalesce(own.variance, 0) AS specific_variance,
        sqrt(if(factor_variance >= -specific_variance, factor_variance + specific_variance, NULL))
            AS total_risk
    FROM own LEFT JOIN common USING (signal_name, date)"""

VALUE_AT_RISK = f"""
    WITH scenarios AS (
        SELECT signal_name, date, past
        FROM (SELECT DISTINCT signal_name, date FROM weights)
        JOIN (SELECT DISTINCT date AS past FROM assets WHERE {IN_HISTORY}) ON past < date
        QUALIFY row_number() OVER (PARTITION BY signal_name, date ORDER BY past DESC) <= 250),
    losses AS (
        SELECT signal_name, w.date, past, -coalesce(sum(weight * a."return" / 100), 0) AS loss
        FROM scenarios JOIN {WEIGHTS} w USING (signal_name, date)
        LEFT JOIN {ASSETS} a ON a.date = past AND a.barrid = w.barrid
        GROUP BY ALL)
    SELECT signal_name, date, worst[3] AS value_at_risk, list_avg(worst) AS expected_shortfall,
        -r AS realised_loss, -r - worst[3] > 1e-9 AS breach
    FROM (
        SELECT signal_name, date, max(loss, 3) AS worst
        FROM losses GROUP BY ALL HAVING count(*) = 250)
    JOIN {DAILY_BOOK} USING (signal_name, date)"""

COMBINED_FUND = f"""
    WITH shares AS MATERIALIZED (
        SELECT *, 1 / vol / sum(1 / vol) OVER (PARTITION BY date) AS share,
            dense_rank() OVER (ORDER BY date) AS day
        FROM (
            SELECT signal_name, date, r, stddev_samp(r) OVER past AS vol
            FROM {DAILY_BOOK}
            WINDOW past AS (
                PARTITION BY signal_name ORDER BY date ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING)
            QUALIFY t > 63 AND vol > 1e-9)),
    positions AS (
        SELECT day, signal_name, barrid, coalesce(share * weight, 0) AS held
        FROM {WEIGHTS} JOIN shares USING (signal_name, date)),
    changes AS (
        SELECT day, signal_name, barrid, sum(held) AS held, sum(change) AS change
        FROM (
            SELECT *, held AS change FROM positions
            UNION ALL SELECT day + 1, signal_name, barrid, 0, -held FROM positions)
        GROUP BY ALL),
    books AS (
        SELECT day, sum(apart) AS unnetted_leverage, sum(abs(held)) AS leverage,
            sum(traded_apart) AS unnetted_traded, sum(abs(change)) AS traded
        FROM (
            SELECT day, barrid, sum(abs(held)) AS apart, sum(abs(change)) AS traded_apart,
                sum(held) AS held, sum(change) AS change
            FROM changes GROUP BY ALL)
        GROUP BY day)
    SELECT * EXCLUDE (day)
    FROM (
        SELECT day, date, count(*) AS n_portfolios, sum(share * r) AS "return"
        FROM shares GROUP BY ALL)
    JOIN books USING (day)"""

POSITION_HISTORIES = f"""
    WITH days AS (
        SELECT signal_name, barrid, date, next_date, if(weight > 0, 'long', 'short') AS side,
            coalesce(weight * "return", 0) AS gain,
            t - row_number() OVER (PARTITION BY signal_name, barrid, side ORDER BY date) AS run
        FROM {_HOLDINGS} JOIN {DAILY_BOOK} USING (signal_name, date) WHERE weight <> 0),
    totals AS (
        SELECT *,
            sum(gain) OVER (PARTITION BY signal_name, barrid, side, run ORDER BY date) AS total
        FROM days)
    SELECT signal_name, barrid, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
        side, bool_or(next_date IS NULL) AS still_open, sum(gain) AS contribution,
        max(greatest(peak, 0) - total) AS worst_fall
    FROM (
        SELECT *,
            max(total) OVER (PARTITION BY signal_name, barrid, side, run ORDER BY date) AS peak
        FROM totals)
    GROUP BY signal_name, barrid, side, run"""

ATTACH_FACTORS = f"""
    SELECT date, signal_name, r AS "return", mkt_rf, smb, hml, rmw, cma, rf
    FROM {DAILY_BOOK} JOIN {FACTORS} USING (date)"""

_OVER_THREE_FACTORS = f"""(
    SELECT *, "return" - rf AS y FROM ({ATTACH_FACTORS})
    WHERE mkt_rf + smb + hml + rf IS NOT NULL)"""

_OVER_FIVE_FACTORS = f"""(
    SELECT *, "return" AS y FROM ({ATTACH_FACTORS})
    WHERE mkt_rf + smb + hml + rmw + cma IS NOT NULL)"""

FACTOR_REGRESSION = f"""
    SELECT * FROM {regression_table(_OVER_THREE_FACTORS, "signal_name", FIVE_FACTORS[:3])}"""

ANNUALIZE_COEFFICIENTS = f"""
    SELECT signal_name, term, coefficient,
        coefficient * if(term = 'intercept', 252, 1) AS annual_coefficient
    FROM ({FACTOR_REGRESSION})"""

PORTFOLIO_FACTOR_REGRESSION = f"""
    SELECT signal_name, term, coefficient, 252 * coefficient AS annual_coefficient, std_error,
        t_stat, r_squared, n_obs
    FROM {regression_table(_OVER_FIVE_FACTORS, "signal_name", FIVE_FACTORS)}"""

PORTFOLIO_REPORT = f"SELECT * FROM {_summary_sql(WEIGHTS, SIGNALS)}"


def _workflow_sql(signal: str, date_filter: str = "true") -> str:
    """Build SQL summarising the signal named 'created' on the dates matching `date_filter`."""
    alphas, weights = (
        f"(FROM {cte_name} WHERE {date_filter})" for cte_name in ("created", "chosen")
    )
    return f"""
        WITH created AS {signal},
        chosen AS (
            SELECT signal_name, date, barrid, weight FROM {optimal_weights_sql("created", True, True)}),
        spread AS (SELECT * FROM {performance_metrics_sql(long_format_returns_sql(alphas))} WHERE quantile = 'spread')
        SELECT (SELECT count(*) FROM created) AS n_signal_rows,
            (SELECT count(*) FROM chosen) AS n_weight_rows,
            (SELECT annual_return FROM spread) AS spread_annual_return,
            (SELECT sharpe_ratio FROM spread) AS spread_sharpe,
            coalesce(n_days, 0) AS n_days, * EXCLUDE (signal_name, n_days)
        FROM (SELECT 'created' AS signal_name)
        LEFT JOIN {_summary_sql(weights, alphas)} USING (signal_name)"""


RESEARCH_WORKFLOW = _workflow_sql(CREATED_SIGNAL)

_VALUE_SIGNAL = characteristic_signal_sql(
    "value",
    f"(FROM {TRADABLE} WHERE date BETWEEN '2016-09-01' AND '2019-02-28')",
    10,
    0.03,
)

CUSTOM_WORKFLOW = _workflow_sql(
    f"(SELECT * REPLACE ('created' AS signal_name) FROM {_VALUE_SIGNAL})",
    "date > '2017-06-30'",
)

_MEMBERS = f"""(
    SELECT a.date, barrid, "return", arg_max(market_cap, d.date) AS cap
    FROM {TRADABLE} a JOIN {DETAILS} d USING (barrid)
    WHERE market_cap > 0 AND a.date - d.date BETWEEN 1 AND 10
    GROUP BY ALL)"""

# Each date's augmented matrix holds the factor rows and columns, then a row and a column for the
# industry constraint, then the right-hand side column.
RETURN_ATTRIBUTION = f"""
    WITH names AS (
        SELECT factor, row_number() OVER (ORDER BY factor) AS i, count(*) OVER () AS n_factors
        FROM (SELECT DISTINCT factor FROM exposures)),
    known AS MATERIALIZED (
        SELECT d.date, barrid, factor, i, n_factors, exposure
        FROM (SELECT DISTINCT date FROM weights) d
        ASOF JOIN (SELECT DISTINCT date FROM exposures) m ON m.date < d.date
        JOIN {EXPOSURES} e ON e.date = m.date JOIN names USING (factor)),
    exposed AS MATERIALIZED (
        SELECT *, if(starts_with(factor, 'ind_'), cap * exposure, 0) AS industry_cap
        FROM {_MEMBERS} JOIN known USING (date, barrid)),
    terms AS (
        SELECT date, a.i, b.i AS j, sqrt(a.cap) * a.exposure * b.exposure AS v
        FROM exposed a JOIN exposed b USING (date, barrid) WHERE a."return" IS NOT NULL
        UNION ALL
        SELECT date, i, n_factors + 2,
            sqrt(cap) * exposure * least(greatest("return", -20), 20) / 100
        FROM exposed WHERE "return" IS NOT NULL
        UNION ALL SELECT date, i, n_factors + 1, industry_cap FROM exposed
        UNION ALL SELECT date, n_factors + 1, i, industry_cap FROM exposed
        UNION ALL
        SELECT date, i, j, (i = j AND i <= n_factors)::DOUBLE
        FROM (SELECT DISTINCT date, n_factors FROM exposed),
            range(1, n_factors + 2) a(i), range(1, n_factors + 3) b(j)),
    cells AS (SELECT date, i, j, sum(v) AS v FROM terms GROUP BY ALL),
    moves AS (
        SELECT date, i, v AS move FROM {gauss_jordan_steps("cells", "date")} JOIN names USING (i)
        WHERE k = n_factors + 1 AND j = n_factors + 2),
    parts AS (
        SELECT signal_name, date, coalesce('factor:' || factor, 'specific') AS source,
            sum(weight * exposure * move) AS explained
        FROM {_HOLDINGS} JOIN known USING (date, barrid) JOIN moves USING (date, i)
        WHERE "return" IS NOT NULL GROUP BY signal_name, date, ROLLUP (factor)),
    days AS (
        SELECT *,
            if(source = 'specific', r - coalesce(explained, 0), coalesce(explained, 0)) AS part
        FROM {DAILY_BOOK}
        CROSS JOIN (SELECT 'factor:' || factor AS source FROM names UNION ALL SELECT 'specific')
        LEFT JOIN parts USING (signal_name, date, source))
    SELECT signal_name, year(date)::INT AS year, source, sum(part) AS contribution,
        if(max(r) - min(r) > 1e-15, covar_pop(part, r) / var_pop(r), NULL) AS risk_share
    FROM days GROUP BY ALL"""

CAP_WEIGHTED_BENCHMARK = f"""
    WITH members AS {_MEMBERS}
    SELECT date, count(*) AS n_members, sum(cap) AS total_cap,
        coalesce(sum(weight * "return" / 100), 0) AS bmk_return,
        1 / sum(weight * weight) AS effective_members, list_sum(max(weight, 10)) AS top_ten_weight
    FROM (SELECT *, cap / sum(cap) OVER (PARTITION BY date) AS weight FROM members)
    GROUP BY date"""

PORTFOLIO_CAPACITY = f"""
    WITH calendar AS (
        SELECT *, lead(date) OVER (PARTITION BY signal_name ORDER BY date) AS next_date
        FROM (SELECT DISTINCT signal_name, date FROM weights)),
    held AS (
        SELECT signal_name, next_date AS date, barrid, weight AS held
        FROM {WEIGHTS} JOIN calendar USING (signal_name, date) WHERE next_date IS NOT NULL),
    liquid AS (
        SELECT date + age::INTEGER AS date, barrid, avg(price * volume) AS liquidity
        FROM {ASSETS} JOIN {DETAILS} USING (date, barrid), range(1, 31) ages(age)
        WHERE price > 0 AND volume >= 0 GROUP BY ALL),
    trades AS (
        SELECT signal_name, abs(coalesce(weight, 0) - coalesce(held, 0)) AS trade,
            coalesce(liquidity, 0) AS liquidity
        FROM {WEIGHTS} FULL JOIN held USING (signal_name, date, barrid)
        LEFT JOIN liquid USING (date, barrid))
    SELECT signal_name, fund_millions, sum(trade) AS traded,
        sum(greatest(0, trade - 0.1 * liquidity / (fund_millions * 1e6))) AS unfilled,
        unfilled / nullif(traded, 0) AS unfilled_share
    FROM trades, (VALUES (1), (10), (100), (1000)) sizes(fund_millions)
    GROUP BY signal_name, fund_millions"""
