"""Unsupervised purchase frequency model, based on Fader, Hardie and Lee (2005).

Each customer buys at their own constant rate and may drop out permanently after any visit. Rates follow
a gamma distribution whose mean is estimated from repeat visits, so a few weeks of sales are enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.models.base import DECIMALS

_FITTING_STEPS = 500


@dataclass(frozen=True)
class VisitRates:
    """Models visit rates from ``visits``, ``tenure`` (days since first visit) and ``recency`` (days since last).

    Attributes:
        horizon: The prediction horizon in days.
        prior_days: The gamma prior's rate parameter, equivalent to observing ``shape`` visits in this many days.
        shape: The gamma prior's shape parameter. Higher values mean more similar rates across customers.
        leaving: The dropout probability after the first visit. It decreases with each further visit.
    """

    horizon: int
    prior_days: float
    shape: float = 1.5
    leaving: float = 0.1

    @classmethod
    def fit(cls, customers: DataFrame, horizon: int) -> VisitRates:
        # Collect at most one row per calendar day, and add a pseudo-observation to keep the estimate finite.
        cohorts = (
            customers.groupBy("tenure")
            .agg(expr("count(*)"), expr("sum(visits - 1)"))
            .collect()
        )
        tenure, size, repeat_visits = np.array(
            [(horizon, 1, 1), *sorted(cohorts)], float
        ).T
        prior_days = float(horizon)
        for _ in range(_FITTING_STEPS):
            prior_days = (
                cls.shape
                * size.sum()
                / ((cls.shape * size + repeat_visits) / (prior_days + tenure)).sum()
            )
        return cls(horizon, round(float(prior_days), DECIMALS))

    def lapse_log_odds(self) -> Column:
        """Return the log-odds of no visit within the horizon, whether by chance or through dropout."""
        log_likelihood_ratio = f"least({self._seen()} * ln({self._days()} / ({self._days()} - recency)), 5)"
        dropout_odds = f"{self.leaving / (1 - self.leaving)}D * 2 / (visits + 1) * exp({log_likelihood_ratio})"
        return expr(f"ln(({dropout_odds} + {self._idle()}) / (1 - {self._idle()}))")

    def visits_if_any(self) -> Column:
        """Return the expected number of visits within the horizon, given at least one visit."""
        return expr(
            f"{self.horizon} * {self._seen()} / {self._days()} / (1 - {self._idle()})"
        )

    def _seen(self) -> str:
        return f"({self.shape}D + visits - 1)"

    def _days(self) -> str:
        return f"({self.prior_days}D + tenure)"

    def _idle(self) -> str:
        return (
            f"pow({self._days()} / ({self._days()} + {self.horizon}), {self._seen()})"
        )
