"""Closing, ageing, returns and forecast jobs over a data folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import closing, outlook, receipts
from lendspark.operators.servicing import amortization_ledger
from lendspark.session import output_root, work_path
from lendspark.sources.files import write_table
from lendspark.sources.tables import read_tables


def payment_reversal_report(spark: SparkSession, root: str) -> DataFrame:
    """Reversed payments matched to the payments they cancel."""
    return closing.payment_reversals(*read_tables(spark, root, "payments", "reversals"))


def month_end_close(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Monthly balances of the loan book; they and the set-aside payments are written as tables under ``output``."""
    loans, payments = read_tables(spark, root, "loans", "payments")
    output = output or f"{output_root(spark)}/tables"
    book = closing.closing_book(loans)
    ledger = write_table(amortization_ledger(book, payments), work_path(spark, "ledger"))
    set_aside = write_table(closing.set_aside_payments(book, payments, ledger), f"{output}/set_aside_payments")
    return write_table(closing.monthly_balances(book, payments, ledger, set_aside), f"{output}/monthly_balances")


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly movement of loans between days-past-due buckets."""
    return outlook.roll_rates(*read_tables(spark, root, "loans", "payments"))


def credit_loss_provision(spark: SparkSession, root: str) -> DataFrame:
    """Losses to provide for over the next twelve months, per days-past-due bucket."""
    return outlook.credit_loss_provision(*read_tables(spark, root, "loans", "payments"))


def unallocated_receipt_matching(spark: SparkSession, root: str) -> DataFrame:
    """Unallocated receipts with the missed instalments they most likely pay."""
    return receipts.match_unallocated_receipts(*read_tables(spark, root, "payments", "loans"))


def cash_flow_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Interest and principal due from active loans per future month."""
    return outlook.cash_flow_forecast(*read_tables(spark, root, "loans", "payments"))


def portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Interest earned and principal lost per disbursement year and risk category."""
    return outlook.portfolio_returns(*read_tables(spark, root, "loans", "customers", "payments"))


def default_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """Expected defaults of active loans under the economy of past years."""
    return outlook.default_stress_test(*read_tables(spark, root, "loans", "customers", "payments"))


def simulated_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Simulated payments of every instalment due."""
    return outlook.simulated_repayments(*read_tables(spark, root, "loans", "customers"))
