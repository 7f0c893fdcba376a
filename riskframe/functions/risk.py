"""Risk scoring rule: aggregate monthly repayment history into a score and map it to a risk level."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numbers import stable_sum
from riskframe.schema import RISK_LEVEL_NAMES

# Weight of each repayment status: 0 is on time, 1 to 5 are increasingly overdue, C is settled and
# X is unreported. Status 4 has no weight in the lender's rule, so it does not affect the score.
STATUS_WEIGHTS = {"0": 0, "1": 1, "2": 2, "3": 3, "5": 5, "C": 0, "X": 1}

# Scores are rounded to this many decimals before banding, so that 1 + 1/3 + 1/6 is exactly 1.5.
SCORE_DECIMALS = 9


def month_weight(months_balance: Column) -> Column:
    """Return the recency weight: 1 for month 0, 1/2 for month -1, and so on. Null for month 1."""
    return F.try_divide(F.lit(1.0), 1.0 - months_balance)


def round_score(score: Column) -> Column:
    return F.round(score, SCORE_DECIMALS)


@dataclass(frozen=True)
class RiskRule:
    """Status weights and inclusive upper score thresholds for the no-risk and medium-risk levels."""

    status_weights: Mapping[str, float] = field(default_factory=STATUS_WEIGHTS.copy)
    no_risk_up_to: float = 1.5
    medium_risk_up_to: float = 3.5

    def status_weight(self, status: Column) -> Column:
        """Look up the weight of ``status``, or return null if there is no exact match."""
        map_args = [
            F.lit(item) for pair in self.status_weights.items() for item in pair
        ]
        return F.try_element_at(F.create_map(*map_args), status)

    def month_score(self) -> Column:
        """Return one history row's contribution to its account's score."""
        return month_weight(F.col("months_balance")) * self.status_weight(
            F.col("status")
        )

    def score(self) -> Column:
        """Aggregate an account's history rows into its risk score."""
        return round_score(stable_sum(self.month_score()))

    def level(self, score: Column) -> Column:
        high_risk, medium_risk, no_risk = RISK_LEVEL_NAMES
        return (
            F.when(score <= self.no_risk_up_to, no_risk)
            .when(score <= self.medium_risk_up_to, medium_risk)
            .when(score.isNotNull(), high_risk)
        )


DEFAULT_RULE = RiskRule()
