"""Default settings and column conventions shared by every step of the research workflow."""

from collections.abc import Sequence
from datetime import date

# Calendar: date range to load, last in-sample date, and trading days per year.
HISTORY_START = date(1996, 1, 1)
HISTORY_END = date(2024, 12, 31)
IN_SAMPLE_END = date(2018, 1, 1)
TRADING_DAYS = 252

# Signal creation: price floor, trailing return window and skip (in rows), and assumed
# information coefficient (IC).
MIN_PRICE = 5.0
TRAILING_WINDOW = 230
TRAILING_SKIP = 22
ASSUMED_IC = 0.05

# Reports: number of quantile portfolios and of histogram bins.
NUM_BINS = 5
HISTOGRAM_BINS = 50

# Backtest: default signal name, risk aversion, and supported constraint names.
DEFAULT_SIGNAL_NAME = "my_first_signal"
GAMMA = 50
ZERO_BETA = "ZeroBeta"
ZERO_INVESTMENT = "ZeroInvestment"
NEUTRALITY_CONSTRAINTS = (ZERO_BETA, ZERO_INVESTMENT)

# Trading frictions, as fractions of capital: cost per unit traded and maximum position size.
TRADING_COST = 0.001
POSITION_LIMIT = 0.003

# Daily returns are clipped to this magnitude before model fitting.
RETURN_LIMIT = 0.2

# The five published factors of Fama and French (2015).
FIVE_FACTORS = ("mkt_rf", "smb", "hml", "rmw", "cma")

# A panel has one row per date and security. Stacked panels are distinguished by a name column.
PANEL_KEY = ("date", "barrid")
SIGNAL_KEY = ("signal_name",)

# Partition keys for cross-sectional (per date) and time-series (per security) operations on
# stacked panels. The more selective column comes first, matching the corresponding window specs.
CROSS_SECTION_KEY = ("date", "signal_name")
HOLDING_KEY = ("barrid", "signal_name")

# These columns are percentages in the asset panel and decimals everywhere else.
PERCENT_COLUMNS = ("return", "specific_risk")

# Column names. As the `by` argument, they are the grouping keys; empty means a single series.
Columns = Sequence[str]
