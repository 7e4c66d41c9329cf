"""Portfolio report jobs over a data folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import borrowers
from lendspark.operators import portfolio as ops
from lendspark.sources.tables import read_table, read_tables


def portfolio_default_rate(spark: SparkSession, root: str) -> DataFrame:
    """Headline default rate of the approved book."""
    return ops.portfolio_default_rate(read_table(spark, root, "loans"))


def institution_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed against declared default rate per partner school."""
    return ops.institution_default_rates(*read_tables(spark, root, "loans", "institutions"))


def default_rate_by_institution_type(spark: SparkSession, root: str) -> DataFrame:
    """Default performance per type of partner school."""
    return ops.default_rate_by_institution_type(*read_tables(spark, root, "loans", "institutions"))


def vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default and closure rates per application-quarter cohort."""
    return ops.vintage_default_rates(read_table(spark, root, "loans"))


def top_cities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k cities with the most customers."""
    return ops.top_cities(read_table(spark, root, "customers"), k)


def city_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio size, value and default share per borrower city."""
    return ops.city_portfolio_summary(*read_tables(spark, root, "customers", "loans"))


def borrower_concentration(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k largest borrowers by approved exposure and their share of the book."""
    return ops.borrower_concentration(read_table(spark, root, "loans"), k)


def kyc_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Approved exposure by the borrower's KYC status."""
    return ops.kyc_exposure(*read_tables(spark, root, "loans", "customers"))


def loan_purpose_mix(spark: SparkSession, root: str) -> DataFrame:
    """Applications, approval rate and amounts per loan purpose."""
    return ops.loan_purpose_mix(read_table(spark, root, "loans"))


def linked_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customers who share contact or identity details, with their joint exposure."""
    return borrowers.linked_borrowers(*read_tables(spark, root, "customers", "loans"))


def anonymous_borrower_release(spark: SparkSession, root: str, secret: str, k: int = 5) -> DataFrame:
    """Borrowers for training and analysis, without names or identifiers."""
    return borrowers.anonymous_release(*read_tables(spark, root, "customers", "markets", "loans"), secret=secret, k=k)


def customer_loan_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-borrower application and default history."""
    return ops.customer_loan_history(*read_tables(spark, root, "customers", "loans"))


def inactive_partner_lending(spark: SparkSession, root: str) -> DataFrame:
    """Loans through unknown or non-active partner schools."""
    return ops.inactive_partner_lending(*read_tables(spark, root, "loans", "institutions"))


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    """Cash collected, failed and unallocated receipts per month."""
    return ops.monthly_collections(read_table(spark, root, "payments"))


def payment_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payments per status, largest first."""
    return ops.payment_status_counts(read_table(spark, root, "payments"))


def payment_method_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Observed against expected payment-method mix."""
    return ops.payment_method_distribution(read_table(spark, root, "payments"))


def institution_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of the approved book per partner school and school type."""
    return ops.institution_concentration(*read_tables(spark, root, "loans", "institutions"))
