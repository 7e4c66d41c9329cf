"""Ageing, returns and forecasts of the loan book: what is overdue, what lending earned, what it should bring in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match, lookup
from lendspark.functions.draws import keyed_uniform
from lendspark.functions.keys import once_per_key, tasks_for
from lendspark.operators.servicing import amortization_ledger, distinct_payments, installment_schedule, loan_balances
from lendspark.operators.underwriting import default_probability, emi_recalculation, monthly_rate, risk_category
from lendspark.rules import (
    AS_OF, CREDIT_POLICY, RECOVERY_RULES, SEED, SERVICEABLE_STATUSES, SERVICING_RULES, CreditPolicy, RecoveryRules, ServicingRules,
)

# Default rates of each past year's economy, as a multiple of the policy's assumption.
STRESS_YEARS = ((2019, 1.0), (2020, 1.8), (2021, 1.5), (2022, 1.2), (2023, 1.0), (2024, 0.9))
PAID_OFF = "Paid off"


def aged_loans(
    loans: DataFrame,
    payments: DataFrame,
    as_of: dt.date = AS_OF,
    rules: ServicingRules = SERVICING_RULES,
    buckets: RecoveryRules = RECOVERY_RULES,
) -> DataFrame:
    """Days-past-due bucket of each loan at every month end, and the one at the month end before.

    What a loan has paid by a month end covers its instalments oldest first; the
    oldest one left open sets the days past due. Month ends and monthly payments
    of a loan meet in one window over ``loan_id``. Both are dealt by loan over enough tasks for each
    to hold its rows in memory.
    """
    tasks = tasks_for(payments)
    terms = emi_recalculation(loans).where(F.col("loan_term_months").isNotNull() & (F.col("recorded_emi") > 0))
    dated = once_per_key(loans.select("loan_id", "disbursement_date", "current_loan_status"), "loan_id").where(
        F.col("disbursement_date").isNotNull() & F.col("current_loan_status").isin(*SERVICEABLE_STATUSES)
    )
    book = terms.select("loan_id", "loan_term_months", "recorded_emi").join(dated, "loan_id")
    months = F.sequence(F.trunc("disbursement_date", "month"), F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))
    month_ends = book.where(F.col("disbursement_date") <= F.lit(as_of)).select(
        "loan_id",
        F.explode(F.transform(months, F.last_day)).alias("month_end"),
        F.struct("loan_term_months", "recorded_emi", "disbursement_date", "current_loan_status").alias("loan"),
    )
    # Receipts without a loan share one loan_id; their status keeps them out before rows are dealt.
    feed = payments.where(F.col("payment_status").isin("Successful", "Reversed")).repartition(tasks, "loan_id")
    paid = (
        distinct_payments(feed, ["payment_id", "loan_id", "payment_date", "payment_amount", "payment_status"])
        .groupBy("loan_id", F.last_day("payment_date").alias("month_end"))
        .agg(
            F.sum("payment_amount").alias("amount"),
            F.max(F.when(F.col("payment_status") == "Successful", F.col("payment_date"))).alias("last_success"),
        )
    )
    loan = Window.partitionBy("loan_id")
    so_far = month_ends.unionByName(paid, allowMissingColumns=True).repartition(tasks, "loan_id").select(
        "loan_id",
        "month_end",
        "loan",
        F.coalesce(F.sum("amount").over(loan.orderBy("month_end")), F.lit(0)).alias("paid"),
        F.max("last_success").over(loan).alias("last_success"),
    )
    # Whole cents, as a rounded quotient could cover an instalment that is a fraction short.
    covered = F.greatest(F.lit(0), F.expr("cast(paid * 100 as bigint) div cast(loan.recorded_emi * 100 as bigint)")).cast("int")
    days = F.datediff("month_end", F.date_add("loan.disbursement_date", (covered + 1) * rules.days_per_instalment))
    finished = (covered >= F.col("loan.loan_term_months")) | (
        (F.col("loan.current_loan_status") == "Closed") & (F.col("month_end") >= F.col("last_success"))
    )
    bucket = first_match([(finished, PAID_OFF), *((days <= high, label) for high, label in buckets.buckets)], buckets.bucket_other)
    aged = so_far.where(F.col("loan").isNotNull()).select("loan_id", "month_end", bucket.alias("to_bucket"))
    return aged.withColumn("from_bucket", F.lag("to_bucket").over(loan.orderBy("month_end")))


def roll_rates(
    loans: DataFrame,
    payments: DataFrame,
    as_of: dt.date = AS_OF,
    rules: ServicingRules = SERVICING_RULES,
    buckets: RecoveryRules = RECOVERY_RULES,
) -> DataFrame:
    """Share of loans that move from one days-past-due bucket to another within each month."""
    moves = aged_loans(loans, payments, as_of, rules, buckets).where(F.col("from_bucket").isNotNull())
    counts = moves.groupBy("month_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    started = F.sum("loans").over(Window.partitionBy("month_end", "from_bucket"))
    return counts.withColumn("roll_rate", F.col("loans") / started)


def loss_probabilities(moves: DataFrame, buckets: RecoveryRules = RECOVERY_RULES, months: int = 12) -> DataFrame:
    """Chance that a loan of each bucket reaches the last one within ``months``, if every month moves loans as ``moves`` did.

    ``moves`` has ``from_bucket``, ``to_bucket`` and ``loans``. The last bucket is never left, as being there once is
    enough. A bucket that no loan started in keeps its loans. The shares are one small matrix
    in a single row, which is applied month by month.
    """
    names = [label for _, label in buckets.buckets] + [buckets.bucket_other, PAID_OFF]
    lost = len(buckets.buckets)

    def moved(a: str, b: str | None = None) -> Column:
        same = F.col("from_bucket") == a if b is None else (F.col("from_bucket") == a) & (F.col("to_bucket") == b)
        return F.coalesce(F.sum(F.when(same, F.col("loans"))), F.lit(0)).cast("double")

    shares = F.array(*(F.array(*(F.coalesce(F.try_divide(moved(a, b), moved(a)), F.lit(float(a == b))) for b in names)) for a in names))
    first = F.array(*(F.lit(float(k == lost)) for k in range(len(names))))

    def month(chances: Column, _: Column) -> Column:
        def next_chance(row: Column, k: Column) -> Column:
            reached = F.aggregate(F.zip_with(row, chances, lambda share, chance: share * chance), F.lit(0.0), lambda x, y: x + y)
            return F.when(k == lost, 1.0).otherwise(reached)

        return F.transform("shares", next_chance)

    chances = F.aggregate(F.sequence(F.lit(1), F.lit(months)), first, month)
    labels = F.array(*(F.lit(n) for n in names))
    return moves.agg(shares.alias("shares")).select(F.inline(F.arrays_zip(labels.alias("bucket"), chances.alias("loss_probability"))))


def credit_loss_provision(
    loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES, buckets: RecoveryRules = RECOVERY_RULES
) -> DataFrame:
    """What to set aside per days-past-due bucket for the losses of the next twelve months.

    The moves of the last twelve month ends give the chance that a loan reaches the last bucket; what is not
    recovered there, by the middle of its recovery band, is lost.
    """
    aged = aged_loans(loans, payments, as_of, rules, buckets)
    recent = F.col("from_bucket").isNotNull() & (F.col("month_end") > F.last_day(F.add_months(F.lit(as_of), -12)))
    moves = aged.where(recent).groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    now = aged.where(F.col("month_end") == F.last_day(F.lit(as_of))).select("loan_id", F.col("to_bucket").alias("bucket"))
    owed = loan_balances(loans, payments, rules).select("loan_id", "outstanding_principal")
    held = now.join(owed, "loan_id", "left").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("outstanding_principal"), F.lit(0.0)).alias("outstanding_principal")
    )
    lost = 1 - sum(buckets.recovery_bands[-1]) / 200
    return held.join(loss_probabilities(moves, buckets), "bucket").withColumn(
        "provision", F.col("outstanding_principal") * F.col("loss_probability") * F.lit(lost)
    )


def cash_flow_forecast(
    loans: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES
) -> DataFrame:
    """Interest and principal that active loans should pay per future month, and what their terms leave unpaid.

    The balance before each instalment follows from the annuity formula, so
    instalments are plain rows and no loan is walked through in order.
    """
    active = once_per_key(
        loans.select("loan_id", "current_loan_status", "disbursement_date", "course_duration_months", "base_interest_rate"), "loan_id"
    ).where(
        (F.col("current_loan_status") == "Active") & F.col("disbursement_date").isNotNull() & F.col("course_duration_months").isNotNull()
    )
    owed = loan_balances(loans, payments, rules).where(F.col("outstanding_principal") > rules.paid_off_balance)
    terms = emi_recalculation(loans).select("loan_id", "loan_term_months", F.col("rule_emi").alias("emi"))
    step = rules.days_per_instalment
    first = F.greatest(F.lit(1), F.floor(F.datediff(F.lit(as_of), F.col("disbursement_date")) / F.lit(step)) + 1).cast("int")
    due = (
        active.join(owed.select("loan_id", "outstanding_principal"), "loan_id")
        .join(terms, "loan_id")
        .withColumns({"r": monthly_rate(), "first": first})
        .where(F.col("first") <= F.col("loan_term_months"))
        .withColumn("k", F.explode(F.sequence("first", "loan_term_months")))
    )
    growth = F.pow(1 + F.col("r"), F.col("k") - F.col("first"))
    paid = F.when(F.col("r") == 0, F.col("emi") * (F.col("k") - F.col("first"))).otherwise(F.col("emi") * F.try_divide(growth - 1, F.col("r")))
    due = due.withColumn("balance", F.col("outstanding_principal") * growth - paid).where(F.col("balance") > rules.paid_off_balance)
    due = due.withColumn("interest", F.col("balance") * F.col("r"))
    due = due.withColumn("principal", F.least(F.col("emi") - F.col("interest"), F.col("balance")))
    left = F.col("balance") - F.col("principal")
    last = (left <= rules.paid_off_balance) | (F.col("k") == F.col("loan_term_months"))
    return due.groupBy(F.trunc(F.date_add("disbursement_date", F.col("k") * step), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum("interest").alias("expected_interest"),
        F.sum("principal").alias("expected_principal"),
        F.sum(F.when(last, left).otherwise(0.0)).alias("uncovered_principal"),
    )


def _balances_with_risk(loans: DataFrame, customers: DataFrame, payments: DataFrame, policy: CreditPolicy) -> DataFrame:
    """Balance, loan facts and risk category of every serviceable loan."""
    cols = ["loan_id", "customer_id", "loan_amount", "base_interest_rate", "disbursement_date", "current_loan_status"]
    people = once_per_key(customers.select("customer_id", "customer_profile"), "customer_id")
    return (
        loan_balances(loans, payments)
        .join(once_per_key(loans.select(*cols), "loan_id"), "loan_id")
        .join(people, "customer_id", "left")
        .withColumn("risk_category", risk_category(policy))
    )


def portfolio_returns(loans: DataFrame, customers: DataFrame, payments: DataFrame, policy: CreditPolicy = CREDIT_POLICY) -> DataFrame:
    """Interest collected against principal lost per disbursement year and risk category."""
    book = _balances_with_risk(loans, customers, payments, policy).where(F.col("disbursement_date").isNotNull())
    amount = F.col("loan_amount").cast("double")
    lost = F.coalesce(F.col("current_loan_status") == "Defaulted", F.lit(False))
    sums = book.groupBy(F.year("disbursement_date").alias("disbursement_year"), "risk_category").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").cast("decimal(25,2)").alias("disbursed"),
        (F.sum(F.col("base_interest_rate").cast("double") * amount) / F.sum(amount)).alias("mean_interest_rate"),
        F.sum("interest_paid").alias("interest_collected"),
        F.sum(F.when(lost, F.col("outstanding_principal")).otherwise(0.0)).alias("principal_lost"),
        F.sum(F.when(lost, 0.0).otherwise(F.col("outstanding_principal"))).alias("principal_outstanding"),
    )
    return sums.withColumn("net_return", F.col("interest_collected") - F.col("principal_lost")).withColumn(
        "net_return_percentage", 100 * F.col("net_return") / F.col("disbursed").cast("double")
    )


def default_stress_test(
    loans: DataFrame, customers: DataFrame, payments: DataFrame, years: tuple = STRESS_YEARS, policy: CreditPolicy = CREDIT_POLICY
) -> DataFrame:
    """Defaults to expect on active loans if the economy of each past year came back."""
    book = _balances_with_risk(loans, customers, payments, policy).where(F.col("current_loan_status") == "Active")
    sums = book.groupBy("risk_category").agg(F.count(F.lit(1)).alias("loans"), F.sum("outstanding_principal").alias("outstanding_principal"))
    scenarios = F.array(*(F.struct(F.lit(year).alias("scenario_year"), F.lit(factor).alias("factor")) for year, factor in years))
    rate = F.least(F.lit(1.0), default_probability(policy) * F.col("factor"))
    return (
        sums.select("*", F.inline(scenarios))
        .withColumn("stressed_default_rate", rate)
        .select(
            "scenario_year",
            "risk_category",
            "loans",
            "outstanding_principal",
            "stressed_default_rate",
            (F.col("loans") * F.col("stressed_default_rate")).alias("expected_defaults"),
            (F.col("outstanding_principal") * F.col("stressed_default_rate")).alias("principal_at_risk"),
        )
    )


def simulated_repayments(
    loans: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF, rules: ServicingRules = SERVICING_RULES, seed: int = SEED
) -> DataFrame:
    """How borrowers would repay each instalment due: late, in part or not at all, by their credit profile.

    All chance comes from draws keyed by loan and instalment, so a rerun gives
    the same payments. The ledger then splits them into interest and principal.
    """

    def chance(tag: str) -> Column:
        return keyed_uniform(F.concat(F.col("k").cast("string"), F.lit(":"), F.col("loan_id").cast("string")), tag, seed)

    cols = ["loan_id", "customer_id", "loan_amount", "current_loan_status"]
    book = once_per_key(loans.select(*cols), "loan_id").where(F.col("loan_amount") > 0)
    people = once_per_key(customers.select("customer_id", "customer_profile"), "customer_id")
    terms = emi_recalculation(loans).select("loan_id", "rule_emi")
    profile = F.col("customer_profile")
    known = book.join(terms, "loan_id").join(people, "customer_id", "left").select(
        "loan_id",
        "current_loan_status",
        "rule_emi",
        lookup(profile, [(p, share) for p, share, _ in rules.behaviour], rules.behaviour_other[0]).alias("punctual"),
        lookup(profile, [(p, days) for p, _, days in rules.behaviour], rules.behaviour_other[1]).alias("longest"),
    )
    schedule = installment_schedule(loans, as_of, rules).withColumnRenamed("payment_sequence_number", "k")
    due = schedule.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("loan_id"))).join(known, "loan_id")
    stop = 1 + F.floor(keyed_uniform("loan_id", "stop", seed) * F.greatest(F.lit(1), F.floor(F.col("n") / 2)))
    due = due.where(~F.coalesce(F.col("current_loan_status") == "Defaulted", F.lit(False)) | (F.col("k") <= stop))
    late = F.when(chance("ontime") < F.col("punctual"), 0).otherwise(1 + F.floor(F.col("longest") * chance("delay")))
    due = due.withColumn("late", late.cast("int"))
    failed = (F.col("late") > 30) & (chance("fail") < 0.3)
    part = (F.col("late") > 15) & (chance("part") < 0.2)
    amount = F.when(failed, 0.0).when(part, F.round(F.col("rule_emi") * (0.5 + 0.4 * chance("share")), 2)).otherwise(F.col("rule_emi"))
    exam = F.month("due_date").isin(*rules.exam_months) & (chance("exam") < 0.3)
    days = (F.col("late") + F.when(exam, 3 + F.floor(8 * chance("extra"))).otherwise(0)).cast("int")
    paid = due.select(
        "loan_id",
        F.col("k").alias("payment_sequence_number"),
        "due_date",
        F.date_add("due_date", days).alias("payment_date"),
        days.alias("days_late"),
        F.when(failed, "Failed").otherwise("Successful").alias("payment_status"),
        amount.alias("payment_amount"),
    )
    booked = amortization_ledger(loans, paid.withColumn("payment_id", F.col("payment_sequence_number").cast("bigint")), rules)
    split = booked.select("loan_id", "payment_sequence_number", "interest_amount", "principal_amount", "total_outstanding_principal")
    return paid.join(split, ["loan_id", "payment_sequence_number"]).withColumn(
        "penalty_amount", F.col("days_late") * F.lit(float(rules.penalty_per_day))
    )
