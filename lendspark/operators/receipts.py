"""Receipts that were parked without a loan, matched to the missed instalments they most likely pay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.keys import once_per_key
from lendspark.operators.servicing import distinct_payments, missed_installments
from lendspark.rules import AS_OF, SERVICING_RULES, ServicingRules
from lendspark.session import checkpoint_root

RECEIPT, INSTALMENT = ["payment_id"], ["loan_id", "payment_sequence_number"]


def possible_matches(receipts: DataFrame, instalments: DataFrame, tolerance: int = 1, days: int = 60) -> DataFrame:
    """Every receipt with every instalment it may pay: amounts at most ``tolerance`` apart, paid 0 to ``days`` days after the due date.

    Both sides are dealt into cells of whole rupees and of ``days`` + 1 days, and each receipt looks
    into the neighbouring cells too. So the join runs on equal keys, not on ranges.
    """
    span = days + 1

    def day(column: str) -> Column:
        return F.floor(F.datediff(column, F.lit(dt.date(2000, 1, 1))) / span)

    def rupees(amount: Column) -> Column:
        return F.floor(amount / max(1, tolerance)).cast("bigint")

    paid = F.col("payment_amount")
    looked = receipts.select(
        "payment_id", "payment_date", "payment_amount",
        F.explode(F.sequence(rupees(paid - tolerance), rupees(paid + tolerance))).alias("_rupees"),
        day("payment_date").alias("_day"),
    ).withColumn("_day", F.explode(F.array(F.col("_day"), F.col("_day") - 1)))
    due = instalments.withColumns({"_rupees": rupees(F.col("emi_amount")), "_day": day("due_date")})
    late = F.datediff("payment_date", "due_date")
    difference = F.col("payment_amount") - F.col("emi_amount")
    return (
        looked.join(due, ["_rupees", "_day"])
        .where((F.abs(difference) <= tolerance) & late.between(0, days))
        .select(*RECEIPT, *INSTALMENT, "due_date", difference.cast("decimal(16,2)").alias("amount_difference"), late.alias("days_late"))
    )


def best_pairs_first(pairs: DataFrame) -> DataFrame:
    """The pairs that are left if the best one of all is taken, then the best one whose sides are both still free, and so on.

    A pair that is the best one for both of its sides is taken sooner or later, whatever happens
    elsewhere. So each step takes all such pairs at once and removes what their sides could still have had.
    """
    rank = F.struct(F.abs("amount_difference").alias("apart"), "days_late", *RECEIPT, *INSTALMENT)
    left, taken = pairs.withColumn("rank", rank).checkpoint(), []
    while not taken or not left.isEmpty():
        firsts = [left.groupBy(*side).agg(F.min("rank").alias("rank")).select("rank") for side in (RECEIPT, INSTALMENT)]
        taken.append(left.join(firsts[0], "rank", "left_semi").join(firsts[1], "rank", "left_semi").checkpoint())
        for side in (RECEIPT, INSTALMENT):
            left = left.join(taken[-1].select(*side), side, "left_anti")
        left = left.checkpoint()
    found = taken[0]
    for more in taken[1:]:
        found = found.unionByName(more)
    return found.drop("rank")


def match_unallocated_receipts(payments: DataFrame, loans: DataFrame, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES) -> DataFrame:
    """Each unallocated receipt with the missed instalment it most likely pays, if any, and how many it might pay.

    Smaller differences in amount go first, then fewer days late, then smaller keys. A receipt
    pays at most one instalment, and an instalment takes at most one receipt.
    """
    feed = distinct_payments(payments, ["payment_id", "payment_date", "payment_amount", "payment_status"])
    receipts = feed.where(F.col("payment_status") == "Unallocated").drop("payment_status")
    owed = once_per_key(loans.select("loan_id", "emi_amount"), "loan_id").where("emi_amount > 0")
    missed = missed_installments(loans, payments, as_of, rules).where("status = 'missed'").select(*INSTALMENT, "due_date").join(owed, "loan_id")
    checkpoint_root(payments.sparkSession)
    pairs = possible_matches(receipts, missed).checkpoint()
    candidates = pairs.groupBy(*RECEIPT).agg(F.count(F.lit(1)).alias("candidates"))
    return receipts.join(candidates, "payment_id", "left").join(best_pairs_first(pairs), "payment_id", "left").select(
        "payment_id", "payment_date", "payment_amount", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        *INSTALMENT, "due_date", "amount_difference",
    )
