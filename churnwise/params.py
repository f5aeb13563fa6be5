"""Run parameters for the retention jobs, frozen so a run is reproducible."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Administrative stock codes that book fees, postage or adjustments rather
# than products; used when no admin_codes table is supplied.
DEFAULT_ADMIN_CODES = ("POST", "D", "M", "BANK CHARGES", "AMAZONFEE", "DOT", "CRUK", "C2", "S")

# Persona names in rank order, best composite RFM score first; used when no
# persona playbook table is supplied.
DEFAULT_PERSONA_NAMES = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Need Attention",
    "Hibernating",
    "Lost Customers",
)

MODEL_NAMES = ("logistic_regression", "random_forest", "boosted_trees")


@dataclass(frozen=True)
class RetentionParams:
    """Every tunable of the cleaning, cohort, modelling and reporting steps."""

    min_code_length: int = 5
    min_price: float = 0.01
    min_year: int = 2009
    max_year: int = 2011
    observation_end: dt.datetime = dt.datetime(2011, 6, 1)
    outcome_start: dt.datetime = dt.datetime(2011, 6, 1)
    min_tenure_days: int = 90
    min_invoices: int = 2
    test_size: float = 0.2
    seed: int = 42
    n_folds: int = 5
    n_iter: int = 15
    ks: tuple[int, ...] = (4, 5, 6, 7)
    n_init: int = 10
    kmeans_max_iter: int = 300
    risk_moderate: float = 0.4
    risk_high: float = 0.6
    champion_model: str = "random_forest"
    admin_codes: tuple[str, ...] = field(default=DEFAULT_ADMIN_CODES)

    @property
    def cutoff(self) -> dt.datetime:
        return self.observation_end

    @property
    def tenure_cutoff(self) -> dt.datetime:
        return self.observation_end - dt.timedelta(days=self.min_tenure_days)

    def at_cutoff(self, cutoff: dt.datetime) -> "RetentionParams":
        """Same parameters with both windows moved to ``cutoff``."""
        from dataclasses import replace

        return replace(self, observation_end=cutoff, outcome_start=cutoff)


DEFAULT_PARAMS = RetentionParams()
