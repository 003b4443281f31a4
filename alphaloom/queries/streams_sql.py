"""DuckDB SQL for the expected output of the streaming queries once all input is processed."""

from alphaloom.queries.backtests_sql import MVO_NEUTRAL
from alphaloom.queries.common_sql import SIGNALS, UPDATES, UPSERTS
from alphaloom.queries.information_sql import ICS_BY_DATE
from alphaloom.queries.portfolios_sql import DAILY_BOOK, DAILY_TURNOVER
from alphaloom.queries.signals_sql import CREATE_SIGNAL

STREAM_ASSET_UPDATES = f"SELECT * FROM {UPSERTS}"

STREAM_FEED_HEALTH = f"""
    SELECT received_at::DATE AS received_date, hour(received_at)::INT AS received_hour,
        count(*) AS n_updates, count(*) FILTER (NOT is_valid) AS n_invalid,
        count(*) FILTER (is_valid AND kind = 'delete') AS n_deletes,
        count(*) FILTER (is_valid AND received_at::DATE - date > 1) AS n_late,
        (max(received_at::DATE - date) FILTER (is_valid))::INT AS max_delay_days
    FROM {UPDATES} GROUP BY ALL"""

STREAM_CREATE_SIGNAL = (
    f"SELECT date, barrid, signal, score, alpha FROM ({CREATE_SIGNAL})"
)

STREAM_REBALANCE = MVO_NEUTRAL

STREAM_SIGNAL_MONITOR = f"""
    SELECT signal_name, date, count(*) AS n_rows, count(alpha) AS n_alphas,
        avg(alpha) AS mean_alpha, stddev_samp(alpha) AS std_alpha, max(ic) AS ic
    FROM {SIGNALS} LEFT JOIN {ICS_BY_DATE} USING (signal_name, date) GROUP BY ALL"""

STREAM_PORTFOLIO_MONITOR = f"""
    SELECT signal_name, date, r AS "return", leverage, drawdown FROM {DAILY_BOOK}"""

STREAM_TURNOVER = DAILY_TURNOVER
