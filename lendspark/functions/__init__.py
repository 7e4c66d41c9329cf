"""Column-expression helpers shared by the operators.

Everything here returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from lendspark.functions.bands import first_match
from lendspark.functions.draws import keyed_uniform
from lendspark.functions.keys import once_per_key
from lendspark.functions.numeric import annuity_payment, calendar_months_between, loan_term, try_ratio

__all__ = [
    "annuity_payment",
    "calendar_months_between",
    "first_match",
    "keyed_uniform",
    "loan_term",
    "once_per_key",
    "try_ratio",
]
