"""Tests that factor covariance matrices match whether built on executors or on the driver."""

from alphaloom.operators.exposures import collect_covariances, covariance_matrices
from alphaloom.sources.tables import FACTOR_COV
from tests.support import day, make_df

FACTORS = ["market", "size"]


def test_matrices_are_symmetric_and_zero_fill_missing_entries(spark):
    entries = [
        (day(9), "size", "size", 5.0),
        (day(0), "market", "size", 2.0),
        (day(0), "market", "market", 1.0),
        (day(0), "size", "size", None),
        (day(5), "market", "market", None),
    ]
    factor_cov = make_df(spark, FACTOR_COV.schema(), entries)
    expected = {day(0): [1.0, 2.0, 2.0, 0.0], day(9): [0.0, 0.0, 0.0, 5.0]}
    collected = collect_covariances(factor_cov, FACTORS)
    assert {
        date: matrix.ravel().tolist() for date, matrix in collected.items()
    } == expected
    assert dict(covariance_matrices(factor_cov, FACTORS).collect()) == expected


def test_empty_input_returns_no_matrices(spark):
    assert collect_covariances(make_df(spark, FACTOR_COV.schema(), []), []) == {}
