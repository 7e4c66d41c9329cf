"""Borrowers as people: who shares details with whom, and what can be told about them without naming them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match
from lendspark.functions.keys import loose_text, once_per_key
from lendspark.operators.components import connected_components
from lendspark.operators.market import assign_markets
from lendspark.operators.portfolio import customer_loan_history

SHARED_DETAILS = ("email", "mobile_number", "pan_number", "aadhar_number")
# What is shown of a borrower, most telling first; each level leaves out what the one before had more.
RELEASE_LEVELS = (("state", "market_city", "birth_year", "gender"), ("state", "birth_year", "gender"), ("state", "gender"), ("state",))


def shared_detail_links(customers: DataFrame, details: tuple[str, ...] = SHARED_DETAILS) -> DataFrame:
    """Pairs ``a``, ``b`` of customers with an equal detail: each customer and the smallest one with that value.

    So a value that many customers share gives one link for each of them, not one for each pair.
    """
    people = once_per_key(customers.select("customer_id", *details), "customer_id")
    values = F.array(*(F.struct(F.lit(c).alias("detail"), loose_text(c).alias("value")) for c in details))
    held = people.select("customer_id", F.inline(values)).where(F.col("value") != "")
    first = held.groupBy("detail", "value").agg(F.min("customer_id").alias("least"), F.max("customer_id").alias("most")).where("least < most")
    return held.join(first, ["detail", "value"]).where("customer_id > least").select(F.col("customer_id").alias("a"), F.col("least").alias("b")).distinct()


def linked_borrowers(customers: DataFrame, loans: DataFrame, details: tuple[str, ...] = SHARED_DETAILS) -> DataFrame:
    """The group of customers that each one belongs to by shared contact or identity details, with its joint loans.

    Details are compared without case and outer white space, each with its own kind. Links carry on from
    customer to customer. The group's id is its smallest customer_id.
    """
    people = once_per_key(customers.select("customer_id"), "customer_id")
    groups = connected_components(shared_detail_links(customers, details)).withColumnRenamed("node", "customer_id")
    book = once_per_key(loans.select("loan_id", "customer_id", "loan_status", "loan_amount", "current_loan_status"), "loan_id")
    approved = F.col("loan_status") == "Approved"
    owed = book.groupBy("customer_id").agg(
        F.count_if(approved).alias("loans"),
        F.sum(F.when(approved, F.col("loan_amount"))).alias("exposure"),
        F.count_if(F.col("current_loan_status") == "Defaulted").alias("defaulted"),
    )
    placed = people.join(groups, "customer_id", "left").select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    sums = placed.join(owed, "customer_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"),
        F.coalesce(F.sum("loans"), F.lit(0)).cast("bigint").alias("group_loans"),
        F.coalesce(F.sum("exposure"), F.lit(0)).cast("decimal(25,2)").alias("group_exposure"),
        F.coalesce(F.sum("defaulted"), F.lit(0)).cast("bigint").alias("group_defaulted_loans"),
    )
    return placed.join(sums, "group_id").select("customer_id", "group_id", "group_customers", "group_loans", "group_exposure", "group_defaulted_loans")


def _keyed_text(key: Column, secret: str) -> Column:
    """A text that only someone with the secret can derive from the key."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), key.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def anonymous_release(customers: DataFrame, markets: DataFrame, loans: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Borrowers without names or identifiers, each shown only by details that at least ``k`` of them share.

    Customers are counted per combination of details, and the levels are decided on these counts. A
    combination that too few share passes its customers on to the next level, which
    shows less. Customers who stay too few at the last one are left out. ``secret``
    keeps the new keys apart from the customers' ids; the same secret gives the same keys.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    details = RELEASE_LEVELS[0]
    born = once_per_key(customers.select("customer_id", "date_of_birth", "gender", "employment_type", "customer_profile"), "customer_id")
    people = born.join(assign_markets(customers, markets).select("customer_id", "state", "market_city"), "customer_id")
    people = people.withColumn("birth_year", F.year("date_of_birth"))

    groups = people.groupBy(*details).agg(F.count(F.lit(1)).alias("left")).withColumn("level", F.lit(None).cast("int"))
    for level, shown in enumerate(RELEASE_LEVELS):
        # Customers who found no earlier level.
        together = F.sum("left").over(Window.partitionBy(*shown))
        groups = groups.withColumn("together", together).withColumn("level", F.when(F.col("level").isNull() & (F.col("together") >= k), level).otherwise(F.col("level")))
        groups = groups.withColumn("left", F.when(F.col("level").isNull(), F.col("left")).otherwise(0))
    known = groups.where("level is not null").select(*(F.col(c).alias(f"_{c}") for c in details), "level")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in details))

    def shown_at(column: str) -> Column:
        return first_match([(F.col("level") == n, F.col(column)) for n, shown in enumerate(RELEASE_LEVELS) if column in shown], F.lit(None))

    history = customer_loan_history(customers, loans).select("customer_id", "applications", "ever_defaulted")
    return people.join(known, same).join(history, "customer_id").select(
        _keyed_text(F.col("customer_id"), secret).alias("borrower_key"),
        *(shown_at(c).alias(c) for c in details),
        "employment_type", "customer_profile", "applications", "ever_defaulted",
    )
