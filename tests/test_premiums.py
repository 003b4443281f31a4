"""Test cross-sectional premiums against per-date NumPy regressions."""

import numpy as np
import pandas as pd
from pytest import approx

from alphaloom.queries.information import cross_sectional_premiums
from alphaloom.sources.tables import EXPOSURES, SIGNALS
from tests.support import read_clean_table

FEATURES = ["alpha", "predicted_beta", "size", "value"]


def daily_coefficients(signal: pd.DataFrame, exposures: pd.DataFrame):
    for date, rows in signal.groupby("date"):
        exposure_history = exposures[exposures.date <= date]
        latest_exposures = exposure_history[
            exposure_history.date == exposure_history.date.max()
        ]
        styles = latest_exposures.pivot(
            index="barrid", columns="factor", values="exposure"
        )
        styles = (
            styles.reindex(index=rows.barrid, columns=FEATURES[2:])
            .fillna(0)
            .to_numpy(float)
        )
        features = np.column_stack([rows[FEATURES[:2]], styles])
        has_enough_variation = len(rows) >= 6 and np.ptp(features, axis=0).all()
        if has_enough_variation and np.linalg.det(np.corrcoef(features.T)) >= 1e-6:
            design_matrix = np.column_stack([np.ones(len(rows)), features])
            yield np.linalg.lstsq(design_matrix, rows["return"])[0]


def test_premiums_and_standard_errors_match_numpy(spark, awkward_dir):
    signals = read_clean_table(awkward_dir, SIGNALS).dropna(
        subset=["alpha", "return", "predicted_beta"]
    )
    exposures = read_clean_table(awkward_dir, EXPOSURES)
    expected = {}
    for signal_name, signal in signals.groupby("signal_name"):
        coefs_by_term = np.transpose(list(daily_coefficients(signal, exposures)))
        for term, coefs in zip(["intercept", *FEATURES], coefs_by_term):
            premium = coefs.mean()
            days = np.arange(len(coefs))
            bartlett_kernel = np.maximum(0, 1 - np.abs(days[:, None] - days) / 6)
            std_error = np.sqrt(
                (coefs - premium) @ bartlett_kernel @ (coefs - premium)
            ) / len(coefs)
            expected[signal_name, term] = approx(
                (len(coefs), premium, std_error, premium / std_error)
            )
    assert len(expected) == 30
    premiums = cross_sectional_premiums(spark, awkward_dir).collect()
    assert {row[:2]: row[2:] for row in premiums} == expected
