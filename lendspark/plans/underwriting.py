"""Underwriting jobs over a data folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import underwriting as ops
from lendspark.session import output_root
from lendspark.sources.files import write_table
from lendspark.sources.tables import read_table, read_tables


def approval_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Keyed credit decision for every application."""
    return ops.approval_decisions(*read_tables(spark, root, "loans", "customers"))


def underwrite_applications(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The approved loan book, written as a Parquet table (replacing the last run) and returned from it."""
    book = ops.underwrite(*read_tables(spark, root, "loans", "customers"))
    return write_table(book, output or f"{output_root(spark)}/tables/approved_loan_book")


def approval_rate_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Observed against expected approval rate per score band."""
    return ops.approval_rate_by_score_band(*read_tables(spark, root, "loans", "customers"))


def sanctioned_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Income-capped rule amounts against recorded amounts."""
    return ops.sanctioned_amounts(*read_tables(spark, root, "loans", "customers"))


def emi_recalculation(spark: SparkSession, root: str) -> DataFrame:
    """Rule instalments against recorded instalments."""
    return ops.emi_recalculation(read_table(spark, root, "loans"))


def loan_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Derived against recorded lifecycle status."""
    return ops.loan_lifecycle(read_table(spark, root, "loans"))


def risk_category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Observed against assumed default rate per risk category."""
    return ops.risk_category_performance(*read_tables(spark, root, "loans", "customers"))


def default_risk_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out default probabilities from a model trained on finished loans; the model is saved."""
    from lendspark.operators.risk_model import default_risk_model as fit_and_score

    loans, customers = read_tables(spark, root, "loans", "customers")
    return fit_and_score(loans, customers, model_path or f"{output_root(spark)}/models/default_risk")
