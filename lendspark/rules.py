"""Business rules as parameter objects.

Each band list is ordered and first-match-wins; a NULL input fails every test and
falls through to the default. The values are the lender's policy constants.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Business date of the delivered books and the seed of every keyed draw.
AS_OF = dt.date(2024, 6, 30)
SEED = 42

SERVICEABLE_STATUSES = ("Active", "Closed", "Defaulted")

# Labels of the market expansion plan, best tier first.
TIER_1 = "TIER 1: Immediate expansion - High priority"
TIER_2 = "TIER 2: Strategic expansion - Medium priority"
TIER_3 = "TIER 3: Future consideration - Long term"
TIER_4 = "TIER 4: Avoid - Low priority"

# Funding advice per tier label prefix.
FUNDING = (
    ("TIER 1", "RECOMMENDED: Allocate 60% of ₹200Cr funding"),
    ("TIER 2", "RECOMMENDED: Allocate 30% of ₹200Cr funding"),
    ("TIER 3", "RECOMMENDED: Allocate 10% of ₹200Cr funding"),
)
NO_FUNDING = "NOT RECOMMENDED: Focus resources elsewhere"

# Implementation labels: (with customers, Tier1, Tier2, otherwise).
COMPLEXITY = (
    "LOW: Build on existing presence",
    "HIGH: Complex regulatory setup",
    "MEDIUM: Standard setup process",
    "LOW: Quick deployment possible",
)
TIMELINE = (
    "Q1: Immediate scale-up",
    "Q2-Q3: Extended setup",
    "Q1-Q2: Standard timeline",
    "Q1: Rapid deployment",
)


@dataclass(frozen=True)
class MarketRules:
    """Sizing, scoring, valuation and prioritisation of city markets."""

    min_enrollment: int = 5000
    min_viable_score: int = 50
    addressable_share: Decimal = Decimal("0.35")
    loan_demand_share: Decimal = Decimal("0.6")
    # Competitor penetration of the addressable market by city tier.
    penetration: tuple = (("Tier1", Decimal("0.45")), ("Tier2", Decimal("0.25")))
    penetration_other: Decimal = Decimal("0.10")
    # Size score: (minimum addressable size, points).
    size_bands: tuple = ((50000, 40), (20000, 32), (10000, 24), (5000, 16))
    size_other: int = 8
    # Economy score: (minimum growth, maximum unemployment, points).
    economy_bands: tuple = ((8, 5, 30), (6, 8, 24), (4, 12, 18))
    economy_other: int = 12
    # Competition score: no customers, then share of penetration.
    competition_empty: int = 20
    competition_bands: tuple = ((Decimal("0.05"), 16), (Decimal("0.15"), 12))
    competition_other: int = 8
    # Risk score: (maximum default rate, points); a NULL rate reads as 8.
    risk_null_rate: float = 8.0
    risk_bands: tuple = ((6, 10), (10, 8), (15, 6))
    risk_other: int = 4
    # Investment by tier: (without customers, with customers).
    investment: tuple = (("Tier1", 8000000, 3000000), ("Tier2", 5000000, 2000000))
    investment_other: tuple = (2000000, 1000000)
    revenue_margin: float = 0.12
    default_growth: float = 6.0
    years: int = 5
    # Five-year discount factor 1.10^5, kept to two places as the board model does.
    discount_divisor: float = 1.61
    # Priority gates: (minimum score, minimum NPV/investment ratio, label).
    priority_gates: tuple = ((80, 5, TIER_1), (70, 3, TIER_2), (60, 2, TIER_3))
    priority_other: str = TIER_4


@dataclass(frozen=True)
class CreditPolicy:
    """Underwriting policy for education loans."""

    # Approval probability by bureau score: (minimum score, probability).
    approval_bands: tuple = ((750, 0.95), (650, 0.80), (550, 0.60))
    approval_other: float = 0.30
    income_multiple: Decimal = Decimal("2.5")
    # Risk category by customer profile.
    risk_categories: tuple = (("excellent", "Low"), ("good", "Medium"), ("fair", "High"))
    risk_other: str = "Critical"
    # Assumed default probability by risk category.
    default_probability: tuple = (("Low", 0.03), ("Medium", 0.08), ("High", 0.18))
    default_probability_other: float = 0.35
    # Repayment term: course months plus a grace/tenor by course length.
    short_course_months: int = 24
    short_course_extra: int = 24
    long_course_extra: int = 36
    # Disbursement lag window in days: floor(45u + 15) gives 15..59.
    min_lag_days: int = 15
    lag_span_days: int = 45


@dataclass(frozen=True)
class ServicingRules:
    """Instalment schedule and payment handling."""

    days_per_instalment: int = 30
    penalty_per_day: Decimal = Decimal("100")
    paid_off_balance: float = 100.0
    exam_months: tuple = (3, 4)
    # Expected behaviour by profile: (profile, on-time share, longest delay in days).
    behaviour: tuple = (("excellent", 0.95, 7), ("good", 0.85, 15), ("fair", 0.70, 30))
    behaviour_other: tuple = (0.50, 60)
    # Expected payment-method mix.
    method_weights: tuple = (
        ("Auto Debit", 0.40),
        ("UPI", 0.30),
        ("Net Banking", 0.20),
        ("Cheque", 0.08),
        ("Cash", 0.02),
    )


@dataclass(frozen=True)
class RecoveryRules:
    """Default dating, ageing buckets, collection stages and recovery bands."""

    days_after_last_payment: int = 60
    days_after_disbursement: int = 90
    # Days-past-due buckets: (maximum days, label); the last label is the rest.
    buckets: tuple = ((30, "0-30 DPD"), (60, "31-60 DPD"), (90, "61-90 DPD"), (180, "91-180 DPD"))
    bucket_other: str = "180+ DPD"
    stages: tuple = ((30, "Early Collection"), (90, "Primary Collection"), (180, "Secondary Collection"))
    stage_other: str = "Legal Action"
    # Recovery percentage band per bucket, in bucket order: (low, high).
    recovery_bands: tuple = ((70, 100), (40, 80), (20, 50), (10, 30), (0, 15))
    # Default reasons: economic-shock years, poor profile, exam-season months, then a draw.
    shock_years: tuple = (2020, 2021)
    dropout_months: tuple = (3, 4)
    other_reasons: tuple = ("Family Issues", "Medical Emergency", "Business Failure", "Other")


MARKET_RULES = MarketRules()
CREDIT_POLICY = CreditPolicy()
SERVICING_RULES = ServicingRules()
RECOVERY_RULES = RecoveryRules()

# Expected weight of each category, per table and column.
EXPECTED_MIX: dict[str, dict[str, dict[object, float]]] = {
    "customers": {
        "gender": {"M": 60, "F": 40},
        "employment_type": {
            "Student": 45, "Part-time Employee": 20, "Full-time Employee": 25, "Self-employed": 8, "Unemployed": 2,
        },
        "customer_profile": {"excellent": 20, "good": 45, "fair": 25, "poor": 10},
        "kyc_status": {"Verified": 85, "Pending": 12, "Rejected": 3},
    },
    "loans": {
        "loan_purpose": {
            "Tuition Fee": 60, "Hostel Fee": 15, "Equipment": 10, "Books & Stationery": 5, "Examination Fee": 5, "Living Expenses": 5,
        },
        "course_duration_months": {12: 10, 24: 20, 36: 30, 48: 30, 60: 10},
    },
    "institutions": {"partnership_status": {"Active": 85, "Inactive": 10, "Under Review": 5}},
    "payments": {"payment_method": dict(SERVICING_RULES.method_weights)},
}

# Names under which customers write a market city, and the name in the markets table.
CITY_ALIASES: dict[str, str] = {"Corvale": "New Corvale"}

# Money for expansion in rupees (200 crore), and the share of it for each tier; the last tier gets none.
EXPANSION_BUDGET = 2_000_000_000
BUDGET_SHARES = ((TIER_1, 0.60), (TIER_2, 0.30), (TIER_3, 0.10))
