"""Servicing and collections jobs over a data folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import recovery, servicing
from lendspark.session import output_root
from lendspark.sources.files import write_table
from lendspark.sources.tables import read_table, read_tables


def installment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Instalments due up to the business date for every serviceable loan."""
    return servicing.installment_schedule(read_table(spark, root, "loans"))


def amortization_ledger(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The amortization ledger, written as a Parquet table and returned from the written files."""
    ledger = servicing.amortization_ledger(*read_tables(spark, root, "loans", "payments"))
    return write_table(ledger, output or f"{output_root(spark)}/tables/amortization_ledger")


def loan_balances(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding principal and interest paid per serviceable loan."""
    return servicing.loan_balances(*read_tables(spark, root, "loans", "payments"))


def late_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Days late and the late-payment penalty of every scheduled payment."""
    return servicing.late_penalty(read_table(spark, root, "payments"))


def payment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome label of every payment of a known loan."""
    return servicing.payment_outcomes(*read_tables(spark, root, "payments", "loans"))


def payment_behavior_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Observed against expected punctuality per credit profile."""
    return servicing.payment_behavior(*read_tables(spark, root, "payments", "loans", "customers"))


def seasonal_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Lateness in exam season against the rest of the year."""
    return servicing.seasonal_lateness(read_table(spark, root, "payments"))


def missed_installments(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled instalments reconciled with payments."""
    return servicing.missed_installments(*read_tables(spark, root, "loans", "payments"))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-loan payment totals."""
    return servicing.payment_summary(read_table(spark, root, "payments"))


def duplicate_payments_report(spark: SparkSession, root: str) -> DataFrame:
    """Instalments paid more than once and re-sent payment rows."""
    return servicing.duplicate_payments(read_table(spark, root, "payments"))


def payment_references(spark: SparkSession, root: str) -> DataFrame:
    """Stable numeric keys and transaction references per instalment."""
    return servicing.payment_references(read_table(spark, root, "payments"))


def collections_register(spark: SparkSession, root: str, output: str | None = None, position: float = 0.5) -> DataFrame:
    """The defaults and collections register, written as a Parquet folder and returned from it."""
    register = recovery.collections_register(*read_tables(spark, root, "loans", "payments"), position=position)
    return write_table(register, output or f"{output_root(spark)}/tables/defaults_collections")


def default_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Primary default reason per defaulted loan."""
    loans, payments, customers = read_tables(spark, root, "loans", "payments", "customers")
    register = recovery.collections_register(loans, payments, keep=("customer_id",))
    return recovery.default_reason(register, customers)


def dpd_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Defaulted loans, exposure and recoveries per days-past-due bucket."""
    return recovery.dpd_bucket_summary(recovery.collections_register(*read_tables(spark, root, "loans", "payments")))


def collection_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Workload and money at stake per collection stage."""
    return recovery.collection_stage_summary(
        recovery.collections_register(*read_tables(spark, root, "loans", "payments"))
    )


def never_paid_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Defaulted loans without any successful payment."""
    return recovery.never_paid_defaults(*read_tables(spark, root, "loans", "payments"))
