"""Characteristic premiums from daily cross-sectional regressions (Fama and MacBeth 1973)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    sqrt,
    when,
)

from alphaloom.conventions import Columns
from alphaloom.functions.numeric import sum_columns, or_zero
from alphaloom.functions.windows import group_window, time_series_window
from alphaloom.operators.exposures import with_style_exposures
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.regression import INTERCEPT, least_squares

# A date is skipped if the determinant of its feature correlation matrix is below this threshold.
_MIN_DETERMINANT = 1e-6
_MIN_STD_ERROR = 1e-12


def cross_sectional_premiums(
    df: DataFrame,
    exposures: DataFrame,
    styles: Columns = ("size", "value"),
    lags: int = 5,
    by: Columns = (),
) -> DataFrame:
    """Regress returns on alpha, beta and styles daily, and average the coefficients per `term`.

    Standard errors are adjusted for autocorrelation over `lags` fitted dates (Newey and West 1987).
    Dates with collinear features or no residual degrees of freedom are skipped. Duplicate rows are
    counted once.
    """
    features = ["alpha", "predicted_beta", *styles]
    series_keys = [*by, "term"]
    observations = with_style_exposures(
        drop_missing(df, "alpha", "return", "predicted_beta"), exposures, styles
    )
    coefficients_by_term = map_from_arrays(lit([INTERCEPT, *features]), "coefficients")
    daily_coefficients = (
        least_squares(observations, "return", features, [*by, "date"])
        .filter(
            (col("n_obs") > len(features) + 1)
            & (col("determinant") >= _MIN_DETERMINANT)
        )
        .select(*by, "date", explode(coefficients_by_term).alias("term", "coefficient"))
        .withColumn(
            "surprise",
            col("coefficient") - avg("coefficient").over(group_window(series_keys)),
        )
    )
    demeaned = col("surprise")
    weighted_lags = (
        2
        * (1 - lag / (lags + 1))
        * or_zero(F.lag(demeaned, lag).over(time_series_window(series_keys)))
        for lag in range(1, lags + 1)
    )
    std_error = sqrt(greatest(F.sum("variation"), lit(0.0))) / count("*")
    t_stat = when(col("std_error") > _MIN_STD_ERROR, col("premium") / col("std_error"))
    return (
        daily_coefficients.withColumn(
            "variation", demeaned * sum_columns([demeaned, *weighted_lags])
        )
        .groupBy(*series_keys)
        .agg(
            count("*").alias("n_dates"),
            avg("coefficient").alias("premium"),
            std_error.alias("std_error"),
        )
        .withColumn("t_stat", t_stat)
    )
