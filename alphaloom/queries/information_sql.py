"""DuckDB reference SQL for the information coefficient queries."""

from alphaloom.queries.common_sql import (
    ALPHAS,
    ASSETS,
    IN_SAMPLE,
    SIGNALS,
    mean_over_std,
)


def rank_ic_sql(rows: str, keys: str = "signal_name") -> str:
    """Build SQL for the Spearman correlation of alpha and return per group and date."""

    def average_rank(value: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY {keys}, date, {value})"
        return f"rank() OVER (PARTITION BY {keys}, date ORDER BY {value}) + ({tie_count} - 1) / 2"

    return f"""(
        SELECT {keys}, date, count(*) AS n_pairs,
            if(max(x) > min(x) AND max(y) > min(y), corr(x, y), NULL) AS ic
        FROM (
            SELECT *, {average_rank("alpha")} AS x, {average_rank('"return"')} AS y
            FROM {rows} WHERE alpha IS NOT NULL AND "return" IS NOT NULL)
        GROUP BY ALL)"""


def _cumulative_ic_sql(ics: str) -> str:
    return f"""
        SELECT *,
            sum(coalesce(ic, 0)) OVER (PARTITION BY signal_name ORDER BY date) AS cumulative_ic
        FROM {ics}"""


def _lagged_alphas_sql(rows: int) -> str:
    return f"""(
        SELECT signal_name, date, barrid,
            lag(alpha, {rows}) OVER (PARTITION BY signal_name, barrid ORDER BY date) AS alpha,
            "return"
        FROM {SIGNALS})"""


def _aligned_returns_sql(rows: int) -> str:
    return f"""
        SELECT signal_name, {rows} AS lag_rows, date, barrid, alpha, a."return" / 100 AS "return"
        FROM {_lagged_alphas_sql(rows)} JOIN {ASSETS} a USING (date, barrid)
        WHERE alpha IS NOT NULL AND a."return" IS NOT NULL"""


ICS_BY_DATE = rank_ic_sql(SIGNALS)

ALIGN_ALPHA_RETURNS = f"SELECT * EXCLUDE (lag_rows) FROM ({_aligned_returns_sql(1)})"

RANK_IC = _cumulative_ic_sql(ICS_BY_DATE)

CUMULATIVE_IC = _cumulative_ic_sql(rank_ic_sql(_lagged_alphas_sql(1)))

IC_SUMMARY = f"""
    SELECT signal_name, count(ic) AS n_dates, avg(ic) AS mean_ic, {mean_over_std("ic")} AS icir
    FROM {ICS_BY_DATE} GROUP BY ALL"""

SIGNAL_LEADERBOARD = f"""
    WITH board AS (
        SELECT signal_name,
            count(early) AS in_days, avg(early) AS in_mean_ic, {mean_over_std("early")} AS in_icir,
            count(late) AS out_days, avg(late) AS out_mean_ic, {mean_over_std("late")} AS out_icir
        FROM (SELECT DISTINCT signal_name FROM signals) LEFT JOIN (
            SELECT *, if({IN_SAMPLE}, ic, NULL) AS early, if({IN_SAMPLE}, NULL, ic) AS late
            FROM {ICS_BY_DATE}) USING (signal_name)
        GROUP BY ALL)
    SELECT signal_name,
        if(in_icir IS NULL, NULL,
            1 + (SELECT count(*) FROM board WHERE in_icir > own.in_icir + 1e-9)) AS in_rank,
        * EXCLUDE (signal_name)
    FROM board own"""

_ALL_LAGS = " UNION ALL ".join(map(_aligned_returns_sql, (0, 1, 5, 22, 63)))

IC_DECAY = f"""
    SELECT signal_name, lag_rows, count(ic) AS n_dates, avg(ic) AS mean_ic, {mean_over_std("ic")} AS icir
    FROM {rank_ic_sql(f"({_ALL_LAGS})", "signal_name, lag_rows")} WHERE ic IS NOT NULL GROUP BY ALL"""

# For each prefix of the IC series, `best` holds the minimum cost and its change points.
IC_BREAKS = f"""
    WITH RECURSIVE numbered AS (
        SELECT *, sum(ic) OVER (PARTITION BY signal_name ORDER BY date) AS total
        FROM ({RANK_IC}) WHERE ic IS NOT NULL),
    series AS MATERIALIZED (
        SELECT signal_name, level, count(*) AS n, list(date ORDER BY date) AS dates,
            [0] || list(total ORDER BY date) AS totals,
            if(max(ic) > min(ic), price * var_samp(ic) * ln(n), 1) AS penalty
        FROM numbered, (VALUES ('strict', 2), ('sensitive', 0.5)) levels(level, price)
        GROUP BY signal_name, level, price),
    search AS (
        SELECT signal_name, level, least(n, 21) - 1 AS stop,
            [{{'cost': 0::DOUBLE, 'total': 0::DOUBLE, 'cuts': [0::BIGINT]}}] AS best
        FROM series
        UNION ALL
        SELECT signal_name, level, stop + 1, list_append(best, list_min([
            {{'cost': b.cost + penalty - (reached - b.total) ** 2 / (stop + 1 - b.cuts[-1]),
                'total': reached, 'cuts': list_append(b.cuts, stop + 1)}}
            FOR b IN best IF stop + 1 - b.cuts[-1] >= least(n, 21)]))
        FROM (
            SELECT search.*, n, penalty, totals[stop + 2] AS reached
            FROM search JOIN series USING (signal_name, level))
        WHERE stop < n),
    segments AS (
        SELECT *, best[-1].cuts AS cuts, unnest(range(1, len(best[-1].cuts)))::INT AS segment
        FROM search JOIN series USING (signal_name, level) WHERE stop = n)
    SELECT signal_name, level, segment, dates[cuts[segment] + 1] AS start_date,
        dates[cuts[segment + 1]] AS end_date, cuts[segment + 1] - cuts[segment] AS n_dates,
        (totals[cuts[segment + 1] + 1] - totals[cuts[segment] + 1]) / n_dates AS mean_ic
    FROM segments"""

WALK_FORWARD_CALIBRATION = f"""
    WITH centred AS (
        SELECT signal_name, date_trunc('month', date)::DATE AS month_start,
            if(max(alpha) OVER day > min(alpha) OVER day, alpha - avg(alpha) OVER day, 0) AS x,
            "return" - avg("return") OVER day AS y
        FROM {ALPHAS} WHERE "return" IS NOT NULL WINDOW day AS (PARTITION BY signal_name, date)),
    learnt AS (
        SELECT m.signal_name, m.month_start, count(x) AS n_train,
            sum(x * y) / nullif(sum(x * x), 0) AS slope
        FROM (SELECT DISTINCT signal_name, month_start FROM centred) m
        LEFT JOIN centred c ON c.signal_name = m.signal_name AND c.month_start < m.month_start
        GROUP BY ALL)
    SELECT signal_name, month_start, n_train, count(*) AS n_test, slope,
        avg((y - slope * x) ** 2) AS test_mse, avg(y * y) AS base_mse
    FROM centred JOIN learnt USING (signal_name, month_start)
    GROUP BY signal_name, month_start, n_train, slope"""
