"""Point-in-time (as-of) lookups against a periodically published risk model."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    date_sub,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.functions.numeric import or_zero
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.batches import (
    VECTOR,
    codes,
    map_groups,
    schema_with,
    to_matrix,
    to_vectors,
)
from alphaloom.plans.groups import deduplicate
from alphaloom.plans.sizing import (
    fits_one_task,
    has_few_groups,
    estimate_shuffle_partitions,
)

MARKET_FACTOR = "market"
INDUSTRY_PREFIX = "ind_"
NO_INDUSTRY = "none"

_FACTOR_COLS = ("factor_1", "factor_2")


def distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the calendar."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def with_model_date(df: DataFrame, model_dates: list[date], gap: int = 0) -> DataFrame:
    """Add `model_date`: the latest of the sorted `model_dates` at least `gap` days back, or null.

    The lookup table has one row per calendar day, which bounds the broadcast size.
    """
    if not model_dates:
        return df.withColumn("model_date", lit(None).cast("date"))
    publish_dates = np.array(model_dates, dtype="datetime64[D]")
    days = np.arange(publish_dates[0], publish_dates[-1] + 1)
    as_of_dates = publish_dates[np.searchsorted(publish_dates, days, side="right") - 1]
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"_day": days, "model_date": as_of_dates})
    )
    join_condition = least(date_sub("date", gap), lit(model_dates[-1])) == F.col("_day")
    return df.join(broadcast(lookup_df), join_condition, "left").drop("_day")


def factor_names(df: DataFrame, *columns: str) -> list[str]:
    """Collect the sorted distinct factors in `columns`. Their count is independent of panel size."""
    names = df.select(explode(array(*columns))).distinct().collect()
    return sorted(name for (name,) in names)


def exposure_vectors(exposures: DataFrame, factors: Columns) -> DataFrame:
    """Pivot to one `exposures` array per model_date and security, in the order of `factors`.

    Missing exposures are 0.
    """
    pivot_aggs = (
        F.max(when(F.col("factor") == name, F.col("exposure"))) for name in factors
    )
    return (
        exposures.filter(F.col("factor").isin(*factors))
        .groupBy(F.col("date").alias("model_date"), "barrid")
        .agg(array(*map(or_zero, pivot_aggs)).cast("array<double>").alias("exposures"))
    )


def with_exposures(
    df: DataFrame,
    exposures: DataFrame,
    factors: Columns,
    model_dates: list[date],
    once_per: Columns | None = None,
) -> DataFrame:
    """Add each row's `model_date` and its `exposures` on that date, without forward-filling.

    Both inputs may be raw scans: they are deduplicated in the shuffles the join already requires.

    An exposure vector is several times the size of its row and is constant until the next model
    date. If `once_per` is set, each vector is kept only on the first row it applies to in each
    group and is null elsewhere; see `exposure_matrix`.
    """
    dated_df = with_model_date(df, model_dates)
    keys = ["model_date", "barrid"]
    vectors = exposure_vectors(exposures, factors)
    if once_per is None:
        return _join_exposure_vectors(
            deduplicate(dated_df, keys), vectors, len(factors)
        )
    is_first = (
        row_number().over(Window.partitionBy(*keys, *once_per).orderBy("date")) == 1
    )
    flagged_df = deduplicate(
        dated_df, keys, estimate_shuffle_partitions(df)
    ).withColumn("_leads", is_first)
    first_row_exposures = when(F.col("_leads"), F.col("exposures"))
    joined_df = _join_exposure_vectors(flagged_df, vectors, len(factors))
    return joined_df.withColumn("exposures", first_row_exposures).drop("_leads")


def exposure_matrix(rows: pa.Table, lookup: pa.Table, n_factors: int) -> np.ndarray:
    """Look up each row's exposures by model_date and security. Unmatched rows get zeros."""
    lookup = lookup.filter(lookup["exposures"].is_valid())
    securities = pc.unique(lookup["barrid"])

    def encode_join_key(table: pa.Table) -> pa.Array:
        epoch_day = table["model_date"].cast(pa.int32()).cast(pa.int64())
        security_idx = pc.index_in(table["barrid"], securities)
        return pc.add(
            pc.multiply(epoch_day, len(securities)), security_idx
        ).combine_chunks()

    lookup_idx = pc.index_in(encode_join_key(rows), encode_join_key(lookup)).fill_null(
        len(lookup)
    )
    vectors = np.asarray(pc.list_flatten(lookup["exposures"])).reshape(
        len(lookup), n_factors
    )
    return np.vstack([vectors, np.zeros(n_factors)])[np.asarray(lookup_idx)]


def can_broadcast_exposures(exposures: DataFrame, factors: Columns) -> bool:
    """Check if `exposure_vectors` is small enough to broadcast. Large tables are not scanned."""
    return fits_one_task(exposures) and has_few_groups(
        exposures, PANEL_KEY, len(factors)
    )


def with_broadcast_exposures(
    df: DataFrame, exposures: DataFrame, factors: Columns, model_dates: list[date]
) -> DataFrame:
    """Like `with_exposures`, but use a broadcast join and do not shuffle or deduplicate `df`.

    Callers should check `can_broadcast_exposures` first.
    """
    vectors = broadcast(exposure_vectors(exposures, factors))
    return _join_exposure_vectors(
        with_model_date(df, model_dates), vectors, len(factors)
    )


def _join_exposure_vectors(
    dated_df: DataFrame, vectors: DataFrame, n_factors: int
) -> DataFrame:
    zero_vector = array_repeat(lit(0.0), n_factors)
    return (
        dated_df.join(vectors, ["model_date", "barrid"], "left")
        .withColumn("exposures", coalesce("exposures", zero_vector))
        .select(*dated_df.columns, "exposures")
    )


def with_style_exposures(
    df: DataFrame, exposures: DataFrame, styles: Columns
) -> DataFrame:
    """Add one exposure column per style, using the dates in `exposures` as the model dates."""
    joined_df = with_exposures(df, exposures, styles, distinct_dates(exposures))
    loadings = (F.col("exposures")[i].alias(style) for i, style in enumerate(styles))
    return joined_df.select(*df.columns, *loadings)


def covariance_matrices(factor_cov: DataFrame, factors: Columns) -> DataFrame:
    """Build `covariances`, the flattened symmetric matrix over `factors`, for each model_date.

    Missing entries are 0.
    """

    def build_matrices(entries: pa.Table, _: np.ndarray) -> pa.Table:
        dates, matrices = _symmetric_matrices(entries, factors)
        return pa.table({"model_date": dates, "covariances": to_vectors(matrices)})

    upper_triangle = upper_triangle_covariances(factor_cov)
    schema = schema_with(upper_triangle, ["model_date"], covariances=VECTOR)
    return map_groups(upper_triangle, ["model_date"], build_matrices, schema)


def collect_covariances(
    factor_cov: DataFrame, factors: Columns
) -> dict[date, np.ndarray]:
    """Collect the covariance matrices in one scan. Callers must check they fit in driver memory."""
    dates, matrices = _symmetric_matrices(
        upper_triangle_covariances(factor_cov).toArrow(), factors
    )
    return dict(zip(dates.to_pylist(), matrices))


def _symmetric_matrices(
    upper_triangle: pa.Table, factors: Columns
) -> tuple[pa.Array, np.ndarray]:
    """Convert `upper_triangle_covariances` rows to their model dates and one matrix per date."""
    names = pa.array(factors, pa.string())
    date_idx, dates = codes(upper_triangle["model_date"])
    row, column = (
        np.asarray(pc.index_in(upper_triangle[col], names)) for col in _FACTOR_COLS
    )
    matrices = np.zeros((len(dates), len(names), len(names)))
    matrices[date_idx, row, column] = matrices[date_idx, column, row] = upper_triangle[
        "covariance"
    ]
    return dates, matrices


def upper_triangle_covariances(factor_cov: DataFrame) -> DataFrame:
    """Return the non-null covariances with factor_1 <= factor_2 for each model_date."""
    valid_df = drop_missing(factor_cov, "covariance").filter(
        F.col("factor_1") <= F.col("factor_2")
    )
    return valid_df.select(
        F.col("date").alias("model_date"), *_FACTOR_COLS, "covariance"
    )


def with_industry(df: DataFrame, exposures: DataFrame) -> DataFrame:
    """Add `industry`: the security's largest industry exposure as of the last one published.

    Memberships are first collapsed into validity intervals (SCD type 2), so the range join
    typically compares each row with only one or two intervals.
    """
    sort_key = struct((-F.col("exposure")).alias("smallness"), "factor")
    security_window = Window.partitionBy("_barrid").orderBy("_since")
    intervals = (
        exposures.filter(
            F.col("factor").startswith(INDUSTRY_PREFIX) & (F.col("exposure") > 0)
        )
        .groupBy(F.col("barrid").alias("_barrid"), F.col("date").alias("_since"))
        .agg(F.min(sort_key)["factor"].alias("industry"))
        .withColumn("_before", lag("industry").over(security_window))
        .filter(~F.col("industry").eqNullSafe(F.col("_before")))
        .withColumn("_until", lead("_since").over(security_window))
    )
    day = F.col("date")
    in_interval = (day >= F.col("_since")) & (
        F.col("_until").isNull() | (day < F.col("_until"))
    )
    return df.join(
        intervals, (F.col("barrid") == F.col("_barrid")) & in_interval, "left"
    ).select(*df.columns, coalesce("industry", lit(NO_INDUSTRY)).alias("industry"))
