"""Fixed schemas of the lending tables.

Every reader in the library applies one of these instead of inferring types, so
identifiers with leading zeros stay text, money keeps its decimal scale and a
date column is a date whatever the file format says.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)
RATE = DecimalType(6, 3)
MONEY_SUM = DecimalType(25, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MARKETS = _schema(
    ("state", StringType()),
    ("city", StringType()),
    ("tier_classification", StringType()),
    ("population_18_35", IntegerType()),
    ("higher_education_enrollment", IntegerType()),
    ("average_household_income", IntegerType()),
    ("unemployment_rate", DoubleType()),
)

INDICATORS = _schema(
    ("state", StringType()),
    ("year", IntegerType()),
    ("gdp_growth_rate", DoubleType()),
    ("inflation_rate", DoubleType()),
    ("employment_rate", DoubleType()),
    ("education_expenditure_percentage", DoubleType()),
)

INSTITUTIONS = _schema(
    ("institution_id", LongType()),
    ("institution_name", StringType()),
    ("institution_code", StringType()),
    ("institution_type", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("tier_classification", StringType()),
    ("establishment_year", IntegerType()),
    ("nirf_ranking", IntegerType()),
    ("placement_percentage", DoubleType()),
    ("average_package", LongType()),
    ("partnership_start_date", DateType()),
    ("partnership_status", StringType()),
    ("default_rate_percentage", DoubleType()),
    ("contact_person_name", StringType()),
    ("contact_email", StringType()),
    ("contact_phone", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("application_number", StringType()),
    ("full_name", StringType()),
    ("date_of_birth", DateType()),
    ("gender", StringType()),
    ("mobile_number", StringType()),
    ("email", StringType()),
    ("pan_number", StringType()),
    ("aadhar_number", StringType()),
    ("current_city", StringType()),
    ("current_state", StringType()),
    ("employment_type", StringType()),
    ("customer_profile", StringType()),
    ("registration_date", DateType()),
    ("kyc_status", StringType()),
    ("annual_income", MONEY),
    ("cibil_score", IntegerType()),
)

LOANS = _schema(
    ("loan_id", LongType()),
    ("loan_application_number", StringType()),
    ("customer_id", LongType()),
    ("requested_amount", MONEY),
    ("base_interest_rate", RATE),
    ("application_date", DateType()),
    ("institution_id", LongType()),
    ("loan_purpose", StringType()),
    ("course_duration_months", IntegerType()),
    ("loan_status", StringType()),
    ("loan_amount", MONEY),
    ("emi_amount", MONEY),
    ("disbursement_date", DateType()),
    ("current_loan_status", StringType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("loan_id", LongType()),
    ("payment_date", DateType()),
    ("due_date", DateType()),
    ("payment_amount", MONEY),
    ("payment_sequence_number", IntegerType()),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
    ("transaction_reference", StringType()),
    ("recorded_at", TimestampType()),
)

REVERSALS = _schema(
    ("reversal_payment_id", LongType()),
    ("original_payment_id", LongType()),
    ("reversal_reason", StringType()),
    ("notified_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "markets": MARKETS,
    "indicators": INDICATORS,
    "institutions": INSTITUTIONS,
    "customers": CUSTOMERS,
    "loans": LOANS,
    "payments": PAYMENTS,
    "reversals": REVERSALS,
}

# Key column of each table: the first column, and for the feeds the column whose
# equal values mark re-sent copies of one row.
KEYS: dict[str, str] = {
    "markets": "state",
    "indicators": "state",
    "institutions": "institution_id",
    "customers": "customer_id",
    "loans": "loan_id",
    "payments": "payment_id",
    "reversals": "reversal_payment_id",
}
