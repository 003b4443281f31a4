"""Window specs. Unless noted, time-series frames count rows (one per date), not calendar days."""

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import unix_date

from alphaloom.conventions import Columns


def group_window(keys: Columns) -> WindowSpec:
    """Partition by `keys`, reversed so the most selective (last) key sorts first for speed."""
    return Window.partitionBy(*reversed(keys))


def time_series_window(by: Columns = ()) -> WindowSpec:
    """Return a window partitioned by `by` and ordered by date."""
    return group_window(by).orderBy("date")


def history(by: Columns = ()) -> WindowSpec:
    """Return a window partitioned by `by` and security, and ordered by date."""
    return time_series_window([*by, "barrid"])


def so_far(by: Columns = ()) -> WindowSpec:
    """Return an expanding window over a daily series, including the current row."""
    return time_series_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def before(by: Columns = ()) -> WindowSpec:
    """Return an expanding window over a daily series, excluding the current row."""
    return time_series_window(by).rowsBetween(Window.unboundedPreceding, -1)


def trailing(num_rows: int, by: Columns = ()) -> WindowSpec:
    """Return a rolling window over the last `num_rows` rows, including the current row."""
    return time_series_window(by).rowsBetween(1 - num_rows, Window.currentRow)


def prior_days_window(gap_days: int = 1) -> WindowSpec:
    """Return a window over a security's rows dated at least `gap_days` calendar days earlier."""
    security_window = group_window(["barrid"]).orderBy(unix_date("date"))
    return security_window.rangeBetween(Window.unboundedPreceding, -gap_days)
