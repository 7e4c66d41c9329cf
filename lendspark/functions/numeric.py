"""Numeric and calendar formulas of the lending rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.rules import CREDIT_POLICY, CreditPolicy


def try_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def loan_term(course_months: Column, policy: CreditPolicy = CREDIT_POLICY) -> Column:
    """Repayment term in months: course plus 24 for short courses, else plus 36. NULL stays NULL."""
    return (
        F.when(course_months <= policy.short_course_months, course_months + policy.short_course_extra)
        .when(course_months.isNotNull(), course_months + policy.long_course_extra)
        .cast("int")
    )


def annuity_payment(principal: Column, monthly_rate: Column, months: Column) -> Column:
    """Level monthly instalment ``P r (1+r)^n / ((1+r)^n - 1)``; ``P / n`` at a zero rate.

    Computed in doubles. NULL if any input is NULL or the term is not positive.
    """
    p = principal.cast("double")
    r = monthly_rate.cast("double")
    n = months.cast("double")
    growth = F.pow(F.lit(1.0) + r, n)
    return (
        F.when(n <= 0, F.lit(None).cast("double"))
        .when(r == 0, p / n)
        .otherwise(p * r * growth / (growth - F.lit(1.0)))
    )


def calendar_months_between(end: Column, start: Column) -> Column:
    """Whole calendar months plus leftover days / 31, rounded to 8 places.

    No fraction when both days of month are equal or both are month ends; the
    result is negative when ``end`` precedes ``start``. This is Spark's
    ``months_between`` on dates.
    """
    return F.months_between(end, start, roundOff=True)
