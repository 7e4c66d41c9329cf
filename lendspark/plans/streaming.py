"""Streaming jobs over a landing folder of payment-feed files.

Each job takes the landing folder, the data folder holding the loan book
(where a job needs it) and a work folder for its checkpoint and output, runs
the stream over everything that has landed (resuming from its checkpoint),
and returns the job's current result as a batch ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.sources.tables import read_table
from lendspark.streaming import feed as streams


def payment_feed_ingest(spark: SparkSession, landing: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """De-duplicated, validated payments store; invalid rows go to ``{work}/quarantine``."""
    source = streams.payment_feed(spark, landing, files_per_trigger)
    streams.ingest_payment_feed(source, f"{work}/store", f"{work}/quarantine", f"{work}/checkpoint")
    return streams.read_payment_store(spark, f"{work}/store")


def streaming_daily_collections(spark: SparkSession, landing: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running daily collections per payment method, late arrivals counted apart."""
    source = streams.payment_feed(spark, landing, files_per_trigger)
    streams.daily_collections_stream(source, f"{work}/totals", f"{work}/checkpoint")
    return streams.read_daily_collections(spark, f"{work}/totals")


def streaming_late_payment_alerts(spark: SparkSession, landing: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for payments made more than 30 days after their due date."""
    source = streams.payment_feed(spark, landing, files_per_trigger)
    streams.late_payment_alerts(source, f"{work}/alerts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts")


def payment_gap_watchlist(
    spark: SparkSession, landing: str, root: str, work: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Active loans that have gone more than 60 days without a successful payment."""
    source = streams.payment_feed(spark, landing, files_per_trigger)
    streams.last_successful_payments(source, f"{work}/last_payments", f"{work}/checkpoint")
    return streams.payment_gap_watchlist(spark, read_table(spark, root, "loans"), f"{work}/last_payments")


def streaming_loan_balances(
    spark: SparkSession, landing: str, root: str, work: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Outstanding principal per serviceable loan, maintained as payments arrive in any order."""
    loans = read_table(spark, root, "loans")
    source = streams.payment_feed(spark, landing, files_per_trigger)
    streams.loan_balance_stream(source, loans, f"{work}/balances", f"{work}/checkpoint")
    return streams.read_loan_balances(spark, loans, f"{work}/balances")
