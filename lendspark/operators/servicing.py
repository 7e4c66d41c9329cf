"""Repayment servicing: instalment schedules, the amortization ledger and payment reconciliation.

Payments are de-duplicated per ``payment_id`` first (the re-sent copies are
identical), then pre-aggregated to the grain of the report before they meet the
loan book, so the unallocated receipts account (a tenth of the feed on one
``loan_id``) is one partial row per task when it crosses a shuffle. Where a
loan's payments must be read in order (the ledger), a window sorts them per
loan; receipts of loans that do not exist never reach it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import lookup
from lendspark.functions.keys import once_per_key, tasks_for
from lendspark.functions.numeric import loan_term
from lendspark.rules import AS_OF, SERVICEABLE_STATUSES, SERVICING_RULES, ServicingRules

PAYMENT_FACTS = [
    "payment_id",
    "loan_id",
    "payment_date",
    "due_date",
    "payment_amount",
    "payment_sequence_number",
    "payment_method",
    "payment_status",
]
# Parts into which the payments of one loan are dealt until those of unknown loans are gone.
LOAN_PARTS = 16


def distinct_payments(payments: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Payments once per ``payment_id``, projected to ``cols`` (the payment facts by default)."""
    cols = cols or PAYMENT_FACTS
    if "payment_id" not in cols:
        cols = ["payment_id", *cols]
    return once_per_key(payments.select(*cols), "payment_id")


def _days_late() -> Column:
    return F.datediff("payment_date", "due_date")


# ---------------------------------------------------------------- schedule


def serviceable_book(loans: DataFrame, cols: list[str]) -> DataFrame:
    """Loans once per id that are disbursed and Active, Closed or Defaulted, projected to ``cols``."""
    keep = ["loan_id", "current_loan_status", "disbursement_date", *[c for c in cols if c not in ("loan_id",)]]
    keep = list(dict.fromkeys(keep))
    return once_per_key(loans.select(*keep), "loan_id").where(
        F.col("current_loan_status").isin(*SERVICEABLE_STATUSES) & F.col("disbursement_date").isNotNull()
    )


def schedule_from_terms(
    loans: DataFrame, term: Column, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Instalments due by ``as_of`` for loans with ``loan_id`` and ``disbursement_date`` and a ``term`` in months.

    ``keep`` names columns of the loan to carry along.
    """
    step = rules.days_per_instalment
    due = F.least(F.floor(F.datediff(F.lit(as_of), F.col("disbursement_date")) / F.lit(step)), term).cast("int")
    return (
        loans.where(term.isNotNull())
        .withColumn("_due", due)
        .where(F.col("_due") >= 1)
        .select("loan_id", "disbursement_date", *keep, F.explode(F.sequence(F.lit(1), F.col("_due"))).alias("payment_sequence_number"))
        .select(
            "loan_id",
            "payment_sequence_number",
            F.date_add("disbursement_date", F.col("payment_sequence_number") * F.lit(step)).alias("due_date"),
            *keep,
        )
    )


def installment_schedule(
    loans: DataFrame, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES
) -> DataFrame:
    """Instalments due up to ``as_of``: k = 1..min(days since disbursement div 30, term), every 30 days.

    Loans with fewer than one instalment due, or without a course length,
    produce no rows; the filter runs before ``sequence`` so no empty range is
    ever generated.
    """
    book = serviceable_book(loans, ["course_duration_months"])
    return schedule_from_terms(book, loan_term(F.col("course_duration_months")), as_of, rules)


# ---------------------------------------------------------------- ledger

def _ledger_book(loans: DataFrame) -> DataFrame:
    """Loans with an amount, once per id."""
    facts = ["loan_id", "loan_amount", "base_interest_rate", "current_loan_status"]
    return once_per_key(loans.select(*facts), "loan_id", by="loan_id").where(F.col("loan_amount") > 0)


def _ledger_rows(book: DataFrame, payments: DataFrame, paid_off: float) -> DataFrame:
    """Payments of the loans in ``book`` with their interest, principal and the balance after them, none rounded.

    Payments are ordered by sequence (NULL last), date and id. A Successful one
    books interest = balance x r and principal = least(amount - interest, balance);
    any other status books zeros. So after ``n`` successful payments the balance is
    ``(loan amount - sum of amount_k / (1 + r)^k) x (1 + r)^n``: a running sum in one
    window per loan instead of a walk from payment to payment. Payments after the first
    one that leaves the balance at or below ``paid_off`` are left out.
    """
    # Receipts without a loan share one loan_id, so payments meet the book dealt into parts.
    part = F.pmod("payment_id", F.lit(LOAN_PARTS)).cast("int")
    facts = ["payment_id", "loan_id", "payment_sequence_number", "payment_date", "payment_amount", "payment_status"]
    feed = payments.select(*facts, part.alias("_part")).repartition("loan_id", "_part").distinct()
    rate = F.col("base_interest_rate").cast("double") / F.lit(1200.0)
    known = book.select(
        "loan_id", F.col("loan_amount").cast("double").alias("_lent"), rate.alias("_r"),
        F.explode(F.sequence(F.lit(0), F.lit(LOAN_PARTS - 1))).alias("_part"),
    )
    in_order = Window.partitionBy("loan_id").orderBy(F.asc_nulls_last("payment_sequence_number"), "payment_date", "payment_id")
    so_far, earlier = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    ok, amount = F.coalesce(F.col("payment_status") == "Successful", F.lit(False)), F.col("payment_amount").cast("double")
    growth = F.pow(1 + F.coalesce("_r", F.lit(0.0)), F.col("_n"))
    # Without an amount or a rate, a successful payment counts as all that is owed.
    settles = ok & (amount.isNull() | F.col("_r").isNull())
    balance = F.when(settles, 0.0).otherwise((F.col("_lent") - F.coalesce("_paid", F.lit(0.0))) * growth)
    rows = (
        feed.join(known, ["loan_id", "_part"])
        .withColumn("_n", F.count_if(ok).over(so_far))
        .withColumn("_paid", F.sum(F.when(ok, amount / growth)).over(so_far))
        .withColumn("_balance", balance)
        .withColumns({"_before": F.coalesce(F.lag("_balance").over(in_order), "_lent"), "_least": F.min("_balance").over(earlier)})
        .where(F.col("_least").isNull() | (F.col("_least") > paid_off))
        .withColumn("interest", F.when(ok, F.col("_before") * F.col("_r")).otherwise(0.0))
        .withColumn("principal", F.when(ok, F.least(amount - F.col("interest"), F.col("_before"))).otherwise(0.0))
    )
    return rows.select(*facts, "interest", "principal", (F.col("_before") - F.col("principal")).alias("balance"), "_n")


def amortization_ledger(
    loans: DataFrame, payments: DataFrame, rules: ServicingRules = SERVICING_RULES
) -> DataFrame:
    """Interest and principal of every applied payment on a declining balance, with the balance after it.

    Amounts are rounded to 2 places on output; the carried balance is not.
    """
    return _ledger_rows(_ledger_book(loans), payments, rules.paid_off_balance).select(
        "payment_id",
        "loan_id",
        "payment_sequence_number",
        "payment_date",
        "payment_amount",
        F.round("interest", 2).alias("interest_amount"),
        F.round("principal", 2).alias("principal_amount"),
        F.round("balance", 2).alias("total_outstanding_principal"),
    )


def loan_balances(loans: DataFrame, payments: DataFrame, rules: ServicingRules = SERVICING_RULES) -> DataFrame:
    """Outstanding principal, applied payments and interest paid per serviceable loan, from its ledger.

    The ledger's rows are summed where its window left them, so they aren't shuffled again.
    """
    book = _ledger_book(loans).where(F.col("current_loan_status").isin(*SERVICEABLE_STATUSES))
    order = F.struct(F.col("payment_sequence_number").isNull(), "payment_sequence_number", "payment_date", "payment_id")
    per_loan = _ledger_rows(book, payments, rules.paid_off_balance).groupBy("loan_id").agg(
        F.round(F.max_by("balance", order), 2).alias("_left"),
        F.max("_n").alias("_applied"),
        F.sum(F.round("interest", 2)).alias("_interest"),
    )
    outstanding = F.coalesce("_left", F.col("loan_amount").cast("double"))
    return book.join(per_loan, "loan_id", "left").select(
        "loan_id",
        outstanding.alias("outstanding_principal"),
        F.coalesce("_applied", F.lit(0)).cast("bigint").alias("applied_payments"),
        F.coalesce("_interest", F.lit(0.0)).alias("interest_paid"),
        (outstanding <= F.lit(rules.paid_off_balance)).alias("paid_off"),
    )


# ---------------------------------------------------------------- payment facts


def late_penalty(payments: DataFrame, rules: ServicingRules = SERVICING_RULES) -> DataFrame:
    """Days early (negative) or late, and a penalty of 100 per late day, for every payment with a due date."""
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_date", "due_date"]).where(
        F.col("due_date").isNotNull()
    )
    days = _days_late()
    return feed.select(
        "payment_id",
        "loan_id",
        days.alias("days_early_late"),
        (F.greatest(days, F.lit(0)).cast("decimal(15,2)") * F.lit(rules.penalty_per_day))
        .cast("decimal(15,2)")
        .alias("penalty_amount"),
    )


def payment_outcomes(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Label each payment of a known loan: failed, pending, partial, late or on time."""
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_date", "due_date", "payment_amount", "payment_status"])
    emi = once_per_key(loans.select("loan_id", "emi_amount"), "loan_id")
    status = F.col("payment_status")
    outcome = (
        F.when(status == "Failed", "failed")
        .when(status == "Pending", "pending")
        .when(~F.coalesce(status == "Successful", F.lit(False)), F.lit(None).cast("string"))
        .when(F.col("payment_amount") < F.col("emi_amount"), "partial")
        .when(F.col("payment_date") > F.col("due_date"), "late")
        .otherwise("on time")
    )
    return feed.join(emi, "loan_id", "inner").select("payment_id", "loan_id", outcome.alias("outcome"))


def payment_behavior(
    payments: DataFrame, loans: DataFrame, customers: DataFrame, rules: ServicingRules = SERVICING_RULES
) -> DataFrame:
    """Observed on-time share and longest delay per credit profile beside the expected behaviour.

    Payments are reduced to one row per loan before meeting the loan book,
    and loans to one row per customer before meeting the customer master.
    """
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_date", "due_date"]).where(
        F.col("due_date").isNotNull()
    )
    per_loan = feed.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("payment_date") <= F.col("due_date")).alias("_on_time"),
        F.max(_days_late()).alias("_max_late"),
    )
    book = once_per_key(loans.select("loan_id", "customer_id"), "loan_id")
    per_customer = per_loan.join(book, "loan_id", "inner").groupBy("customer_id").agg(
        F.sum("_n").alias("_n"), F.sum("_on_time").alias("_on_time"), F.max("_max_late").alias("_max_late")
    )
    people = once_per_key(customers.select("customer_id", "customer_profile"), "customer_id")
    profile = F.col("customer_profile")
    return (
        per_customer.join(people, "customer_id", "inner")
        .groupBy("customer_profile")
        .agg(
            F.sum("_n").cast("bigint").alias("payments"),
            (F.sum("_on_time") / F.sum("_n")).alias("on_time_share"),
            F.greatest(F.max("_max_late"), F.lit(0)).cast("int").alias("max_days_late"),
        )
        .withColumns(
            {
                "expected_on_time_share": lookup(
                    profile, [(p, share) for p, share, _ in rules.behaviour], rules.behaviour_other[0]
                ),
                "expected_max_days_late": lookup(
                    profile, [(p, days) for p, _, days in rules.behaviour], rules.behaviour_other[1]
                ).cast("int"),
            }
        )
    )


def seasonal_lateness(payments: DataFrame, rules: ServicingRules = SERVICING_RULES) -> DataFrame:
    """Late share and mean delay of instalments due in exam season against the rest of the year."""
    feed = distinct_payments(payments, ["payment_id", "payment_date", "due_date"]).where(F.col("due_date").isNotNull())
    season = F.when(F.month("due_date").isin(*rules.exam_months), "exam").otherwise("other")
    return (
        feed.groupBy(season.alias("season"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("payment_date") > F.col("due_date")).cast("bigint").alias("late"),
            F.avg(_days_late()).alias("mean_delay_days"),
        )
        .select("season", "payments", "late", (F.col("late") / F.col("payments")).alias("late_share"), "mean_delay_days")
    )


def transaction_reference(key: Column) -> Column:
    """``TXN`` and the key, padded to 10 digits; longer keys stay whole."""
    text = key.cast("string")
    return F.concat(F.lit("TXN"), F.when(F.length(text) >= 10, text).otherwise(F.lpad(text, 10, "0")))


def payment_references(payments: DataFrame) -> DataFrame:
    """A numeric key ``loan_id × 1000 + sequence`` and ``TXN`` + the key padded to 10 digits per instalment."""
    pairs = (
        payments.select("loan_id", "payment_sequence_number")
        .where(F.col("payment_sequence_number").between(1, 999))
        .distinct()
    )
    key = F.col("loan_id") * F.lit(1000) + F.col("payment_sequence_number")
    return pairs.select(
        "loan_id",
        "payment_sequence_number",
        key.cast("bigint").alias("payment_key"),
        transaction_reference(key).alias("transaction_reference"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per loan in the feed: latest payment date, largest sequence, total paid and payment count."""
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_date", "payment_sequence_number", "payment_amount"])
    return feed.groupBy("loan_id").agg(
        F.max("payment_date").alias("last_payment_date"),
        F.max("payment_sequence_number").alias("last_payment_sequence"),
        F.sum("payment_amount").cast("decimal(25,2)").alias("total_paid"),
        F.count(F.lit(1)).alias("payments"),
    )


def missed_installments(
    loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES
) -> DataFrame:
    """Each scheduled instalment reconciled with the payments made against it: paid, short or missed."""
    book = serviceable_book(loans, ["course_duration_months", "emi_amount"])
    schedule = schedule_from_terms(book, loan_term(F.col("course_duration_months")), as_of, rules, keep=["emi_amount"])
    feed = distinct_payments(payments, ["payment_id", "loan_id", "payment_sequence_number", "payment_amount", "payment_status"])
    ok = F.col("payment_status") == "Successful"
    per_instalment = feed.where(F.col("payment_sequence_number").isNotNull()).groupBy(
        "loan_id", "payment_sequence_number"
    ).agg(
        F.sum(F.when(ok, F.col("payment_amount"))).alias("_paid"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("_successful"),
    )
    joined = schedule.join(per_instalment, ["loan_id", "payment_sequence_number"], "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(25,2)")
    status = (
        F.when(F.coalesce(F.col("_successful"), F.lit(0)) == 0, "missed")
        .when(paid < F.col("emi_amount"), "short")
        .otherwise("paid")
    )
    return joined.select(
        "loan_id",
        "payment_sequence_number",
        "due_date",
        paid.alias("paid_amount"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        status.alias("status"),
    )


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Instalments paid or attempted more than once, and payments the gateway sent twice.

    Rows are dealt by instalment once, over enough tasks for each to hold its groups in memory.
    """
    facts = ["loan_id", "payment_sequence_number", "payment_id", "payment_amount", "payment_status"]
    copies = (
        payments.where(F.col("payment_sequence_number").isNotNull())
        .select(*facts)
        .repartition(tasks_for(payments), "loan_id", "payment_sequence_number")
        .groupBy(*facts)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_instalment = copies.groupBy("loan_id", "payment_sequence_number").agg(
        F.count(F.lit(1)).alias("payment_ids"),
        F.count_if(F.col("payment_status") == "Successful").cast("bigint").alias("successful"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("resent_rows"),
        F.sum("payment_amount").cast("decimal(25,2)").alias("total_paid"),
    )
    return per_instalment.where((F.col("payment_ids") >= 2) | (F.col("resent_rows") >= 1))
