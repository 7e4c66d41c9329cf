"""Data-quality and load-check jobs over a data folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import market as market_ops
from lendspark.operators import quality as ops
from lendspark.sources.tables import read_table, read_tables, register_lookups

FEEDS = ("customers", "loans", "payments")
ALL_TABLES = ("markets", "indicators", "institutions", "customers", "loans", "payments")


def loan_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the loan table as delivered."""
    return ops.loan_quality_profile(read_table(spark, root, "loans"))


def business_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit of the lending rules over loans with a known borrower."""
    return ops.business_rule_audit(*read_tables(spark, root, "loans", "customers"))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references per relationship between the lending tables."""
    customers, loans, payments, institutions, markets = read_tables(
        spark, root, "customers", "loans", "payments", "institutions", "markets"
    )
    return ops.referential_integrity(customers, loans, payments, institutions, markets)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and distinct keys of every lending table."""
    return ops.table_row_counts(dict(zip(ALL_TABLES, read_tables(spark, root, *ALL_TABLES))))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent rows and conflicting versions per key in the three feeds."""
    return ops.duplicate_rows_report(dict(zip(FEEDS, read_tables(spark, root, *FEEDS))))


def lookup_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Size and repeated keys of the two hand-kept lookups, registered as named tables."""
    markets, indicators = register_lookups(spark, root)
    return ops.lookup_key_check({"markets": (markets, ("state", "city")), "indicators": (indicators, ("state", "year"))})


def customer_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Contact and profile defects in the customer master."""
    return ops.customer_quality_profile(read_table(spark, root, "customers"))


def table_preview(spark: SparkSession, root: str, table: str = "loans", key: str = "loan_id", n: int = 5) -> DataFrame:
    """The first n distinct rows of a table by key."""
    return ops.table_preview(read_table(spark, root, table), key, n)


def loans_by_status(
    spark: SparkSession, root: str, column: str = "current_loan_status", value: str = "Defaulted"
) -> DataFrame:
    """One book of loans selected by a status column and value."""
    return ops.loans_by_status(read_table(spark, root, "loans"), column, value)


def serviceable_loans(spark: SparkSession, root: str) -> DataFrame:
    """Disbursed Active, Closed and Defaulted loans."""
    return ops.serviceable_loans(read_table(spark, root, "loans"))


def disbursement_lag_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose disbursement timing breaks policy."""
    return ops.disbursement_lag_exceptions(read_table(spark, root, "loans"))


def query_run_log(spark: SparkSession, root: str, name: str = "Portfolio Dashboard") -> DataFrame:
    """Run the board report once and return its run log."""

    def job() -> DataFrame:
        return market_ops.board_report(*read_tables(spark, root, "markets", "customers", "loans", "indicators"))

    return ops.query_metrics(spark, job, name)


def distribution_check(spark: SparkSession, root: str) -> DataFrame:
    """Observed against expected mix of the categorical columns."""
    return ops.distribution_check({name: read_table(spark, root, name) for name in ("customers", "loans", "institutions", "payments")})
