"""Closing the books: reversed payments and the monthly roll of outstanding principal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.keys import once_per_key
from lendspark.operators.servicing import distinct_payments
from lendspark.rules import AS_OF

MONEY_SUM = "decimal(25,2)"


def payment_reversals(payments: DataFrame, reversals: DataFrame) -> DataFrame:
    """Each reversed payment with the successful payment that its notice says it cancels, and the loan's net receipts."""
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_date", "payment_amount", "payment_status"])
    notices = once_per_key(reversals.select(F.col("reversal_payment_id").alias("payment_id"), "original_payment_id"), "payment_id")
    reversed_rows = feed.where(F.col("payment_status") == "Reversed").select(
        "payment_id",
        "loan_id",
        F.col("payment_date").alias("reversal_date"),
        (-F.col("payment_amount")).cast("decimal(15,2)").alias("reversed_amount"),
    )
    # Only payments that a notice names, and loans with a reversal, leave the large feed.
    named = notices.select(F.col("original_payment_id").alias("payment_id")).where("payment_id is not null").distinct()
    originals = feed.join(named, "payment_id", "left_semi").select(
        F.col("payment_id").alias("original_payment_id"),
        F.struct("loan_id", "payment_date", "payment_amount", "payment_status").alias("original"),
    )
    net = (
        feed.where(F.col("payment_status").isin("Successful", "Reversed"))
        .join(reversed_rows.select("loan_id").distinct(), "loan_id", "left_semi")
        .groupBy("loan_id")
        .agg(F.sum("payment_amount").cast(MONEY_SUM).alias("loan_net_collected"))
    )
    differs = (
        (F.col("original.loan_id") != F.col("loan_id"))
        | (F.col("original.payment_status") != "Successful")
        | (F.col("original.payment_amount") != F.col("reversed_amount"))
    )
    status = (
        F.when(F.col("original_payment_id").isNull(), "no original named")
        .when(F.col("original").isNull(), "original not found")
        .when(differs, "original differs")
        .otherwise("matched")
    )
    found = reversed_rows.join(notices, "payment_id", "left").join(originals, "original_payment_id", "left").join(net, "loan_id", "left")
    found = found.withColumn("match_status", status).withColumn(
        "original_payment_date", F.when(F.col("match_status") == "matched", F.col("original.payment_date"))
    )
    return found.select(
        "payment_id",
        "loan_id",
        "reversal_date",
        "reversed_amount",
        "original_payment_id",
        "match_status",
        "original_payment_date",
        F.datediff("reversal_date", "original_payment_date").alias("days_to_reversal"),
        "loan_net_collected",
    )


def closing_book(loans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans with money paid out by ``as_of``."""
    return loans.where((F.col("loan_amount") > 0) & (F.col("disbursement_date") <= F.lit(as_of)))


def set_aside_payments(loans: DataFrame, payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Money received that the ledger books on no loan, with the reason."""
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_date", "payment_amount", "payment_status"])
    received = feed.where(F.col("payment_status").isin("Successful", "Unallocated"))
    booked = ledger.select(F.col("loan_id").alias("booked_loan")).distinct()
    reason = (
        F.when(F.col("payment_status") == "Unallocated", "not allocated to a loan")
        .when(F.col("booked_loan").isNotNull(), "received after the loan was paid off")
        .otherwise("loan not in the book")
    )
    return (
        received.join(ledger.select("payment_id"), "payment_id", "left_anti")
        .join(booked, F.col("loan_id") == F.col("booked_loan"), "left")
        .select("payment_id", "loan_id", "payment_date", "payment_amount", "payment_status", reason.alias("reason"))
    )


def monthly_balances(loans: DataFrame, payments: DataFrame, ledger: DataFrame, set_aside: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Opening and closing principal of each month, with what was lent, repaid, earned and set aside.

    Loans, ledger and set-aside payments are summed by month first; the running
    balance then crosses one row per month.
    """
    book = once_per_key(loans.select("loan_id", "loan_amount", "disbursement_date"), "loan_id")
    lent = book.groupBy(F.trunc("disbursement_date", "month").alias("month")).agg(F.sum("loan_amount").alias("disbursed"))
    repaid = ledger.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("principal_amount").alias("principal_repaid"), F.sum("interest_amount").alias("interest_collected")
    )
    aside = set_aside.groupBy(F.trunc("payment_date", "month").alias("month")).agg(F.sum("payment_amount").alias("set_aside"))
    starts = book.agg(F.min("disbursement_date").alias("day")).unionAll(payments.agg(F.min("payment_date")))
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))
    spine = starts.agg(F.min("day").alias("day")).where(F.col("day") <= F.lit(as_of)).select(F.explode(months).alias("month"))
    sums = spine
    for part in (lent, repaid, aside):
        sums = sums.unionByName(part, allowMissingColumns=True)

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    # The feed may run on after the business date.
    sums = sums.where(F.col("month") <= F.lit(as_of)).groupBy("month").agg(
        total("disbursed", MONEY_SUM), total("principal_repaid", "double"), total("interest_collected", "double"), total("set_aside", MONEY_SUM)
    )
    by_month = Window.partitionBy(F.lit(1)).orderBy("month")
    closing = F.sum(F.col("disbursed").cast("double") - F.col("principal_repaid")).over(by_month)
    return sums.withColumn("closing_principal", closing).select(
        "month",
        F.coalesce(F.lag("closing_principal").over(by_month), F.lit(0.0)).alias("opening_principal"),
        "disbursed",
        "principal_repaid",
        "interest_collected",
        "closing_principal",
        "set_aside",
    )
