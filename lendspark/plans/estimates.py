"""Approximate dashboard jobs over a data folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import estimates as ops
from lendspark.sources.tables import read_table, read_tables


def approx_market_presence(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and loans per market city."""
    return ops.approx_market_presence(*read_tables(spark, root, "markets", "customers", "loans"))


def approx_loan_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate loan-amount quantiles per purpose."""
    return ops.approx_loan_amount_quantiles(read_table(spark, root, "loans"))


def approx_payment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payment-delay quantiles per payment method."""
    return ops.approx_payment_delay_quantiles(read_table(spark, root, "payments"))
