"""Solve for the dual prices of a chunk of dates under proportional trading costs.

Each risk factor and constraint has a dual price on each date. Given those prices, a security's
optimal weight depends only on its own row: it is unchanged inside a no-trade band around its target,
otherwise trades to the edge of the band, and is clipped to the position limit. The optimal prices
minimise a convex per-date function whose gradient is given by the portfolio's exposure residuals.

An untraded position still depends on the prices at its last trade. The Newton system for a chunk is
therefore block triangular, and every entry is a sum over securities that can be aggregated by block.
Each step is tried with a range of damping factors, the largest of which guarantees descent on the
first unconverged date. Dates converge one at a time in the worst case, and usually together.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np

# A date has converged when each residual is within _TOLERANCE of its gross exposure. That exposure
# uses unclipped target weights, which determine the rounding error, capped at _MAX_LIMITS * limit.
_TOLERANCE = 1e-12
_MAX_LIMITS = 1e4

_ROUNDING_TOLERANCE = 1e-14
_N_STEP_SIZES = 15


class PathAggregates(NamedTuple):
    """Per-date partial sums over a set of securities, evaluated at trial price paths.

    `responses` is the negative Jacobian of one date's holdings with respect to another date's
    prices, at the first trial. `steepest` is a date's diagonal block if every security traded.
    """

    values: np.ndarray
    holdings: np.ndarray
    sizes: np.ndarray
    steepest: np.ndarray
    responses: np.ndarray

    @classmethod
    def for_trials(cls, trials: np.ndarray, flat: np.ndarray | None = None) -> Self:
        """Create aggregates shaped for `trials`, unpacked from `flat` if given and zero otherwise."""
        n_trials, n_days, n_prices = trials.shape
        shapes = [
            (n_trials, n_days),
            trials.shape,
            (n_days, n_prices),
            (n_days, n_prices, n_prices),
        ]
        shapes.append((n_days, n_days, n_prices, n_prices))
        offsets = list(accumulate(map(np.prod, shapes)))
        parts = np.split(np.zeros(offsets[-1]) if flat is None else flat, offsets[:-1])
        return cls(*map(np.reshape, parts, shapes))

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])


@dataclass(frozen=True)
class PositionPanel:
    """Rows of integer-encoded securities sorted by `day`, with each security's `opening` weight.

    `traits` holds each row's loadings on the factors and constraints. `reach` is its precision
    divided by gamma: the target weight per unit of alpha. A security with no row on a day is sold.
    """

    day: np.ndarray
    security: np.ndarray
    alpha: np.ndarray
    reach: np.ndarray
    traits: np.ndarray
    opening: np.ndarray
    cost: float
    limit: float

    def replay(self, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's held weight and new weight along a single price path."""
        daily_weights = [
            (held[0], weight[0]) for _, _, held, _, weight in self._walk(prices[None])
        ]
        return tuple(map(np.concatenate, zip(*daily_weights)))

    def sums(self, trials: np.ndarray) -> PathAggregates:
        sums = PathAggregates.for_trials(trials)
        last_trade = np.full(len(self.opening), -1)
        for day, (rows, net_alpha, held, unclipped, weight) in enumerate(
            self._walk(trials)
        ):
            loadings = self.traits[rows]
            scaled_precision = self.reach[rows]
            security = self.security[rows]
            utility = (
                net_alpha - weight / (2 * scaled_precision)
            ) * weight - self.cost * np.abs(weight - held)
            sums.values[:, day], sums.holdings[:, day] = (
                utility.sum(axis=1),
                weight @ loadings,
            )
            target_size = (np.abs(self.alpha[rows]) + self.cost) * scaled_precision
            size = np.minimum(target_size, _MAX_LIMITS * self.limit) + np.abs(held[0])
            sums.sizes[day], sums.steepest[day] = (
                size @ np.abs(loadings),
                scaled_precision * loadings.T @ loadings,
            )

            # Index of the row whose prices determined each position; -1 if clipped to the limit.
            source_row = np.where(
                unclipped[0] == held[0], last_trade[security], np.r_[rows]
            )
            source_row[weight[0] != unclipped[0]] = -1
            last_trade[:], last_trade[security] = -1, source_row
            source_day = np.where(source_row < 0, -1, self.day[source_row])
            for trade_day in np.unique(source_day[source_row >= 0]):
                trade_rows = source_row[source_day == trade_day]
                scaled_loadings = (
                    self.reach[trade_rows] * loadings[source_day == trade_day].T
                )
                sums.responses[day, trade_day] = (
                    scaled_loadings @ self.traits[trade_rows]
                )
        return sums

    def _walk(self, trials: np.ndarray) -> Iterator[tuple]:
        """Yield each day's row slice and, per trial, net alpha and held, unclipped and new weights."""
        positions = np.tile(self.opening, (len(trials), 1))
        day_offsets = np.searchsorted(self.day, np.arange(trials.shape[1] + 1))
        for day, rows in enumerate(slice(*bounds) for bounds in pairwise(day_offsets)):
            held = positions[:, self.security[rows]]
            scaled_precision = self.reach[rows]
            net_alpha = self.alpha[rows] - trials[:, day] @ self.traits[rows].T
            unclipped = held.clip(
                (net_alpha - self.cost) * scaled_precision,
                (net_alpha + self.cost) * scaled_precision,
            )
            weight = unclipped.clip(-self.limit, self.limit)
            positions[:], positions[:, self.security[rows]] = 0, weight
            yield rows, net_alpha, held, unclipped, weight


def advance_price_paths(
    trials: np.ndarray, sums: PathAggregates, n_factors: int
) -> tuple[np.ndarray, int]:
    """Return the next trial paths and the number of leading dates converged on the first path.

    The first `n_factors` prices are those of uncorrelated factors; the others enforce constraints.
    """
    is_factor = np.arange(trials.shape[2]) < n_factors
    residuals = sums.holdings - is_factor * trials
    scales = np.where(sums.sizes > 0, sums.sizes, 1.0)
    n_converged = (
        (np.abs(residuals) <= _TOLERANCE * scales)
        .all(axis=2)
        .cumprod(axis=1)
        .sum(axis=1)
    )
    first_pending = int(n_converged.max())
    if first_pending == trials.shape[1]:
        return trials[[n_converged.argmax()]], first_pending

    objectives = (
        sums.values[:, first_pending]
        + (trials[:, first_pending, is_factor] ** 2).sum(axis=1) / 2
    )
    accept_threshold = (
        0.5 * objectives.min()
        + 0.5 * objectives[-1]
        + _ROUNDING_TOLERANCE * abs(objectives[-1])
    )
    if n_converged[0] < first_pending or objectives[0] > accept_threshold:
        return (
            trials[
                [np.where(n_converged == first_pending, objectives, np.inf).argmin()]
            ],
            first_pending,
        )

    steps = np.zeros((1 + _N_STEP_SIZES, *trials.shape[1:]))
    for day in range(first_pending, trials.shape[1]):
        carryover = np.tensordot(
            steps[:, :day], sums.responses[day, :day], ([1, 2], [0, 2])
        )
        rhs = residuals[0, day] - carryover
        # Damping in proportion to the residual keeps steps short where no security trades.
        damping = (np.abs(rhs) / scales[day]).max(axis=1).clip(_ROUNDING_TOLERANCE, 1)
        if day == first_pending:
            damping[1:] = np.geomspace(damping[0] / 16, 1, _N_STEP_SIZES)
        diagonal = np.diag(sums.steepest[day])
        hessian = sums.responses[day, day] + np.diag(is_factor | (diagonal == 0))
        damped_hessian = hessian + damping[:, None, None] * sums.steepest[day]
        damped_hessian += np.diag(_ROUNDING_TOLERANCE * diagonal)
        steps[:, day] = np.linalg.solve(damped_hessian, rhs[..., None])[..., 0]
    return trials[0] + steps, first_pending
