"""Approximate dashboard figures from mergeable sketches.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are built per
partition and merged in the shuffle, so each group costs a sketch of fixed
size whatever its row count: a city or a loan purpose holding a third of the
book is no more expensive than any other. Re-sent copies do not change a
distinct-count sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.keys import once_per_key
from lendspark.operators.market import eligible_markets
from lendspark.rules import MARKET_RULES, MarketRules

# Relative standard deviation of the distinct counts and accuracy (1 / rank error) of the quantiles.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_market_presence(
    markets: DataFrame, customers: DataFrame, loans: DataFrame, rules: MarketRules = MARKET_RULES
) -> DataFrame:
    """Approximate distinct customers and loans per eligible market city.

    Customers meet the broadcast market lookup, then their loans; the sketch
    aggregate is partial per task, so no city's rows gather in one place.
    Markets without customers get 0 from the sentinel rows of the lookup.
    """
    cities = eligible_markets(markets, rules).select("city").distinct()
    people = customers.select("customer_id", F.col("current_city").alias("city"))
    matched = people.join(F.broadcast(cities), "city", "inner").join(
        loans.select("loan_id", "customer_id"), "customer_id", "left"
    )
    rows = matched.select("city", "customer_id", "loan_id").unionByName(
        cities.select("city", F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("bigint").alias("loan_id"))
    )
    return rows.groupBy("city").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.approx_count_distinct("loan_id", DISTINCT_RSD).cast("double").alias("approx_loans"),
    )


def approx_loan_amount_quantiles(loans: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of approved loan amounts per purpose, with exact counts."""
    book = once_per_key(loans.select("loan_id", "loan_purpose", "loan_status", "loan_amount"), "loan_id").where(
        F.col("loan_status") == "Approved"
    )
    q = F.percentile_approx("loan_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return book.groupBy("loan_purpose").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q")).select(
        "loan_purpose",
        "loans",
        F.col("_q")[0].cast("decimal(15,2)").alias("median_amount"),
        F.col("_q")[1].cast("decimal(15,2)").alias("p90_amount"),
    )


def approx_payment_delay_quantiles(payments: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of payment delay in days per payment method."""
    feed = once_per_key(
        payments.select("payment_id", "payment_method", "payment_date", "due_date"), "payment_id"
    ).where(F.col("due_date").isNotNull())
    delay = F.datediff("payment_date", "due_date")
    q = F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY)
    return feed.groupBy("payment_method").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q")).select(
        "payment_method",
        "payments",
        F.col("_q")[0].cast("int").alias("p50_delay"),
        F.col("_q")[1].cast("int").alias("p95_delay"),
    )
