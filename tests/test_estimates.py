"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, randn, when
from pytest import approx

from alphaloom.operators import information, profile, quantiles
from alphaloom.queries import information as information_queries
from alphaloom.queries import inspection
from alphaloom.queries import quantiles as quantile_queries
from alphaloom.sources.tables import SIGNALS
from tests.support import assert_same_rows, read_clean_table, day


@pytest.fixture(scope="module")
def alphas(awkward_dir):
    return read_clean_table(awkward_dir, SIGNALS).dropna(subset="alpha")


@pytest.fixture(scope="module")
def wide_date(spark):
    """Build a single-date cross-section of 200,000 securities, about a third with zero alpha."""
    alpha = when(rand(1) < 1 / 3, 0.0).otherwise(F.pow(randn(2), 3))
    return spark.range(0, 200_000, 1, 16).select(
        lit(day(0)).alias("date"),
        col("id").cast("string").alias("barrid"),
        alpha.alias("alpha"),
        randn(3).alias("return"),
    )


def assert_approx_quantile(estimate, values, probability, relative_error):
    """Assert that the estimate is an observed value within tolerance of the target rank."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    rank_tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def assert_portfolios(buckets, cross_section):
    assert buckets.bucket.tolist() == [1, 2, 3, 4, 5]
    assert buckets.upper_alpha.iloc[-1] == cross_section.alpha.max()
    bucket_ids = np.searchsorted(buckets.upper_alpha, cross_section.alpha) + 1
    for bucket in buckets.itertuples():
        assert_approx_quantile(
            bucket.upper_alpha, cross_section.alpha, bucket.bucket / 5, 0.01
        )
        returns = cross_section["return"][bucket_ids == bucket.bucket]
        assert bucket.n_securities == len(returns)
        assert bucket.mean_return == approx(returns.mean(), nan_ok=True)


def test_approx_percentiles_on_edge_cases(spark, awkward_dir, alphas):
    estimates = inspection.approx_signal_percentiles(spark, awkward_dir).collect()
    assert len(estimates) == 7 * alphas.signal_name.nunique()
    for row in estimates:
        values = alphas.signal[alphas.signal_name == row.signal_name].dropna()
        assert row.n_obs == len(values)
        assert_approx_quantile(row.estimate, values, row.pct / 100, 0.001)


def test_approx_percentiles_on_large_cross_section(wide_date):
    values = wide_date.toPandas().alpha
    for row in profile.approx_percentiles(wide_date, "alpha").collect():
        assert_approx_quantile(row.estimate, values, row.pct / 100, 0.001)


def test_approx_portfolios_on_edge_cases(spark, awkward_dir, alphas):
    result = quantile_queries.approx_quantile_portfolios(spark, awkward_dir).toPandas()
    bucket_groups = result.sort_values("bucket").groupby(["signal_name", "date"])
    assert len(bucket_groups) == len(alphas.groupby(["signal_name", "date"]))
    for key, cross_section in alphas.groupby(["signal_name", "date"]):
        assert_portfolios(bucket_groups.get_group(key), cross_section)


def test_approx_portfolios_on_large_cross_section(wide_date):
    buckets = (
        quantiles.approx_quantile_portfolios(wide_date).orderBy("bucket").toPandas()
    )
    assert_portfolios(buckets, wide_date.toPandas())


def test_approx_coverage_on_edge_cases(spark, awkward_dir, alphas):
    expected = {}
    for prefix_length in (0, 4, 7):
        period = alphas.date.astype(str).str[:prefix_length].replace("", "all")
        for key, group in alphas.groupby(["signal_name", period]):
            expected[key] = (
                group.date.min(),
                group.date.max(),
                approx(group.barrid.nunique(), abs=2),
            )
    result = inspection.approx_coverage(spark, awkward_dir).collect()
    assert {row[:2]: row[2:] for row in result} == expected


def test_approx_coverage_on_large_cross_section(wide_date):
    counts = [row.n_securities for row in profile.approx_coverage(wide_date).collect()]
    assert counts == approx([200_000] * 3, rel=0.03)


def test_bootstrap_matches_analytic_standard_error(spark, awkward_dir):
    ics = information_queries.daily_ics(spark, awkward_dir)
    ics_by_signal = dict(list(ics.toPandas().dropna().groupby("signal_name").ic))
    result = information_queries.ic_bootstrap_interval(spark, awkward_dir)
    rows = result.collect()
    assert {row.signal_name for row in rows} == {
        name for name, ic in ics_by_signal.items() if len(ic) >= 30
    }
    for row in rows:
        values = ics_by_signal[row.signal_name]
        mean = values.mean()
        std_error = values.std(ddof=0) / len(values) ** 0.5
        assert (row.n_dates, row.mean_ic) == (len(values), approx(mean))
        assert row.boot_error == approx(std_error, rel=0.1)
        bounds = (mean - 1.96 * std_error, mean + 1.96 * std_error)
        assert (row.ic_low, row.ic_high) == approx(bounds, abs=0.4 * std_error)
    reordered_result = information.ic_bootstrap_interval(
        ics.orderBy(rand(5)), by=["signal_name"]
    )
    assert_same_rows(reordered_result, result, tolerance=0)
