"""Underwriting: credit decisions, sizing, pricing, dating and lifecycle of education loans.

Every random choice is a keyed draw (``lendspark.functions.draws``), so a
loan's decision depends only on its id, never on partitioning or row order,
and any stage can be recomputed after a lost executor with the same result.
Applications meet the customer master once, on ``customer_id``, after both
sides are projected and de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match, lookup
from lendspark.functions.draws import keyed_uniform
from lendspark.functions.keys import once_per_key
from lendspark.functions.numeric import annuity_payment, calendar_months_between, loan_term
from lendspark.rules import AS_OF, CREDIT_POLICY, SEED, SERVICEABLE_STATUSES, CreditPolicy


def approval_probability(policy: CreditPolicy = CREDIT_POLICY) -> Column:
    """Approval probability from ``cibil_score``; lower or NULL scores get the floor."""
    score = F.col("cibil_score")
    return first_match(((score >= low, p) for low, p in policy.approval_bands), policy.approval_other)


def risk_category(policy: CreditPolicy = CREDIT_POLICY) -> Column:
    """Risk category from ``customer_profile``: excellent Low, good Medium, fair High, else Critical."""
    return lookup(F.col("customer_profile"), policy.risk_categories, policy.risk_other)


def default_probability(policy: CreditPolicy = CREDIT_POLICY) -> Column:
    """Assumed default probability of ``risk_category``."""
    return lookup(F.col("risk_category"), policy.default_probability, policy.default_probability_other)


def sanctioned_amount(policy: CreditPolicy = CREDIT_POLICY) -> Column:
    """The request capped at 2.5 incomes, to 2 places; a NULL income leaves the request uncapped."""
    cap = F.col("annual_income") * F.lit(policy.income_multiple)
    return F.round(F.least(F.col("requested_amount"), cap), 2).cast("decimal(15,2)")


def monthly_rate() -> Column:
    """Monthly rate from the annual percentage ``base_interest_rate``."""
    return F.col("base_interest_rate").cast("double") / F.lit(1200.0)


def lifecycle_status(months: Column, term: Column, defaulted: Column) -> Column:
    """Sanctioned before disbursement; Defaulted when flagged; Closed at full term; else Active."""
    return (
        F.when(months < 0, "Sanctioned")
        .when(defaulted, "Defaulted")
        .when(months >= term, "Closed")
        .otherwise("Active")
    )


def _applications_with_scores(loans: DataFrame, customers: DataFrame, customer_cols: list[str], loan_cols: list[str]) -> DataFrame:
    apps = once_per_key(loans.select("loan_id", "customer_id", *loan_cols), "loan_id")
    people = once_per_key(customers.select("customer_id", *customer_cols), "customer_id")
    return apps.join(people, "customer_id", "left")


def approval_decisions(
    loans: DataFrame, customers: DataFrame, seed: int = SEED, policy: CreditPolicy = CREDIT_POLICY
) -> DataFrame:
    """Approve each application when its keyed draw falls below its approval probability."""
    apps = _applications_with_scores(loans, customers, ["cibil_score"], [])
    return apps.select(
        "loan_id",
        "cibil_score",
        approval_probability(policy).alias("approval_probability"),
        keyed_uniform(F.col("loan_id"), "approve", seed).alias("draw"),
    ).withColumn(
        "decision", F.when(F.col("draw") < F.col("approval_probability"), "Approved").otherwise("Rejected")
    )


UNDERWRITTEN_COLUMNS = [
    "loan_id",
    "customer_id",
    "sanctioned_amount",
    "risk_category",
    "loan_term_months",
    "emi_amount",
    "disbursement_date",
    "current_loan_status",
]


def underwrite(
    loans: DataFrame,
    customers: DataFrame,
    as_of: dt.date = AS_OF,
    seed: int = SEED,
    policy: CreditPolicy = CREDIT_POLICY,
    defaulted: Column | None = None,
) -> DataFrame:
    """The approved loan book: decide, size, price, date and age every application.

    ``defaulted`` may name a boolean column of observed defaults; without one
    a loan defaults when its keyed draw falls below its category's assumed
    probability.
    """
    apps = _applications_with_scores(
        loans,
        customers,
        ["cibil_score", "customer_profile", "annual_income"],
        ["requested_amount", "base_interest_rate", "application_date", "course_duration_months"],
    )
    decided = apps.where(
        keyed_uniform(F.col("loan_id"), "approve", seed) < approval_probability(policy)
    )
    lag = F.floor(F.lit(float(policy.lag_span_days)) * keyed_uniform(F.col("loan_id"), "disburse", seed) + F.lit(
        float(policy.min_lag_days)
    )).cast("int")
    sized = decided.withColumns(
        {
            "sanctioned_amount": sanctioned_amount(policy),
            "risk_category": risk_category(policy),
            "loan_term_months": loan_term(F.col("course_duration_months"), policy),
            "disbursement_date": F.date_add("application_date", lag),
        }
    )
    months = calendar_months_between(F.lit(as_of), F.col("disbursement_date"))
    flag = defaulted if defaulted is not None else keyed_uniform(F.col("loan_id"), "default", seed) < default_probability(policy)
    emi = annuity_payment(F.col("sanctioned_amount"), monthly_rate(), F.col("loan_term_months"))
    return sized.withColumns(
        {
            "emi_amount": F.round(emi, 2).cast("decimal(15,2)"),
            "current_loan_status": lifecycle_status(months, F.col("loan_term_months"), flag),
        }
    ).select(*UNDERWRITTEN_COLUMNS)


SCORE_BANDS = (("750+", 750), ("650-749", 650), ("550-649", 550), ("below 550", None))


def approval_rate_by_score_band(
    loans: DataFrame, customers: DataFrame, policy: CreditPolicy = CREDIT_POLICY
) -> DataFrame:
    """Observed approval rate per bureau-score band against the policy's approval probability."""
    apps = _applications_with_scores(loans, customers, ["cibil_score"], ["loan_status"])
    score = F.col("cibil_score")
    band = (
        F.when(score.isNull(), "unknown")
        .when(score >= 750, "750+")
        .when(score >= 650, "650-749")
        .when(score >= 550, "550-649")
        .otherwise("below 550")
    )
    expected = lookup(
        F.col("score_band"),
        [("750+", policy.approval_bands[0][1]), ("650-749", policy.approval_bands[1][1]),
         ("550-649", policy.approval_bands[2][1])],
        policy.approval_other,
    )
    status = F.col("loan_status")
    per_band = apps.groupBy(band.alias("score_band")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(status.isin("Approved", "Rejected")).cast("bigint").alias("decided"),
        F.count_if(status == "Approved").cast("bigint").alias("approved"),
    )
    return per_band.withColumns(
        {
            "observed_rate": F.try_divide(F.col("approved").cast("double"), F.col("decided").cast("double")),
            "expected_rate": expected,
        }
    ).withColumn("gap", F.col("observed_rate") - F.col("expected_rate"))


def sanctioned_amounts(loans: DataFrame, customers: DataFrame, policy: CreditPolicy = CREDIT_POLICY) -> DataFrame:
    """Income-capped rule amount of every approved loan beside the recorded disbursed amount."""
    apps = _applications_with_scores(
        loans, customers, ["annual_income"], ["loan_status", "requested_amount", "loan_amount"]
    ).where(F.col("loan_status") == "Approved")
    income = F.col("annual_income")
    cap = income * F.lit(policy.income_multiple)
    return apps.select(
        "loan_id",
        "requested_amount",
        "annual_income",
        sanctioned_amount(policy).alias("rule_amount"),
        F.coalesce(income.isNotNull() & (cap < F.col("requested_amount")), F.lit(False)).alias("capped"),
        "loan_amount",
    ).withColumns(
        {
            "excess": (F.col("loan_amount") - F.col("rule_amount")).cast("decimal(16,2)"),
            "above_three_incomes": F.coalesce(F.col("loan_amount") > F.lit(3) * F.col("annual_income"), F.lit(False)),
        }
    )


def emi_recalculation(loans: DataFrame, policy: CreditPolicy = CREDIT_POLICY) -> DataFrame:
    """Rule term, monthly rate and instalment of every funded loan against the recorded instalment."""
    book = once_per_key(
        loans.select("loan_id", "loan_amount", "base_interest_rate", "course_duration_months", "emi_amount"), "loan_id"
    ).where(F.col("loan_amount") > 0)
    term = loan_term(F.col("course_duration_months"), policy)
    rule = F.round(annuity_payment(F.col("loan_amount"), monthly_rate(), term), 2)
    recorded = F.col("emi_amount")
    return book.select(
        "loan_id",
        term.alias("loan_term_months"),
        monthly_rate().alias("monthly_interest_rate"),
        rule.alias("rule_emi"),
        recorded.alias("recorded_emi"),
        (recorded.cast("double") - rule).alias("emi_difference"),
        F.coalesce(recorded > F.col("loan_amount"), F.lit(False)).alias("emi_exceeds_amount"),
    )


def loan_lifecycle(loans: DataFrame, as_of: dt.date = AS_OF, policy: CreditPolicy = CREDIT_POLICY) -> DataFrame:
    """Age and derived lifecycle status of every disbursed approved loan against the recorded status."""
    book = once_per_key(
        loans.select("loan_id", "loan_status", "disbursement_date", "course_duration_months", "current_loan_status"),
        "loan_id",
    ).where((F.col("loan_status") == "Approved") & F.col("disbursement_date").isNotNull())
    months = calendar_months_between(F.lit(as_of), F.col("disbursement_date"))
    term = loan_term(F.col("course_duration_months"), policy)
    staged = book.select(
        "loan_id",
        months.alias("months_since_disbursement"),
        term.alias("loan_term_months"),
        F.col("current_loan_status").alias("recorded_status"),
    )
    derived = lifecycle_status(
        F.col("months_since_disbursement"), F.col("loan_term_months"), F.col("recorded_status") == "Defaulted"
    )
    return staged.withColumn("derived_status", derived).select(
        "loan_id",
        "months_since_disbursement",
        "loan_term_months",
        "derived_status",
        "recorded_status",
        F.coalesce(F.col("derived_status") == F.col("recorded_status"), F.lit(False)).alias("agrees"),
    )


def risk_category_performance(
    loans: DataFrame, customers: DataFrame, policy: CreditPolicy = CREDIT_POLICY
) -> DataFrame:
    """Observed default rate and exposure per risk category beside the assumed default probability."""
    book = _applications_with_scores(
        loans, customers, ["customer_profile"], ["current_loan_status", "loan_amount"]
    ).where(F.col("current_loan_status").isin(*SERVICEABLE_STATUSES))
    per_category = book.groupBy(risk_category(policy).alias("risk_category")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("current_loan_status") == "Defaulted").cast("bigint").alias("defaulted"),
        F.sum("loan_amount").cast("decimal(25,2)").alias("exposure"),
    )
    return per_category.select(
        "risk_category",
        "loans",
        "defaulted",
        (F.col("defaulted") / F.col("loans")).alias("observed_default_rate"),
        default_probability(policy).alias("expected_default_rate"),
        "exposure",
    )
