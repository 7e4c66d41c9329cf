"""Synthetic data-set jobs: tables shaped and sized like a given data folder's books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import recovery, servicing, synthetic, underwriting
from lendspark.operators.outlook import simulated_repayments
from lendspark.operators.synthetic import weighted_category
from lendspark.rules import AS_OF, SEED, SERVICING_RULES
from lendspark.session import output_root
from lendspark.sources.files import write_table
from lendspark.sources.tables import read_table, read_tables


def synthetic_customers(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """As many customers as the given customer table, with its city mix and city incomes."""
    customers = read_table(spark, root, "customers")
    n = customers.select(F.count_distinct("customer_id")).first()[0]
    return synthetic.synthetic_customers(spark, int(n), synthetic.city_profile(customers), seed)


def synthetic_institutions(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Schools expanded from the type mix of the given institution table, placed in its customers' cities."""
    institutions, customers, markets = read_tables(spark, root, "institutions", "customers", "markets")
    return synthetic.synthetic_institutions(
        spark, synthetic.institution_type_profile(institutions), synthetic.city_profile(customers, markets), seed=seed
    )


def synthetic_applications(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Applications of the given customers at the given institutions."""
    customers, institutions = read_tables(spark, root, "customers", "institutions")
    return synthetic.synthetic_applications(customers, institutions, seed)


def _serviced_payments(loans: DataFrame, customers: DataFrame, as_of: dt.date, seed: int) -> DataFrame:
    """How the underwritten book's borrowers repay, with interest, principal, balance and penalty of each payment."""
    key = F.col("loan_id") * F.lit(1000) + F.col("payment_sequence_number")
    paid = simulated_repayments(loans, customers, as_of, seed=seed)
    return paid.select(
        key.alias("payment_id"),
        "loan_id",
        "payment_date",
        "due_date",
        F.col("payment_amount").cast("decimal(15,2)").alias("payment_amount"),
        "payment_sequence_number",
        weighted_category(key, SERVICING_RULES.method_weights, "method", seed).alias("payment_method"),
        "payment_status",
        servicing.transaction_reference(key).alias("transaction_reference"),
        F.to_timestamp(F.col("payment_date")).alias("recorded_at"),
        *(F.col(c).cast("decimal(15,2)").alias(c) for c in ("interest_amount", "principal_amount", "total_outstanding_principal", "penalty_amount")),
    )


def portfolio_dataset_build(spark: SparkSession, root: str, seed: int = SEED, as_of: dt.date = AS_OF) -> DataFrame:
    """Build institutions, customers, underwritten loans, serviced payments and the defaults register.

    Each table is written under the session's checkpoint folder and read back
    before the next one is derived from it, so lineage stays short and a lost
    executor costs one table's stage, not the whole build. Returns rows and
    distinct keys per written table.
    """
    out = f"{output_root(spark)}/portfolio_dataset"
    institutions = write_table(synthetic_institutions(spark, root, seed), f"{out}/institutions")
    customers = write_table(synthetic_customers(spark, root, seed), f"{out}/customers")
    applications = write_table(synthetic.synthetic_applications(customers, institutions, seed), f"{out}/applications")
    book = write_table(underwriting.underwrite(applications, customers, as_of, seed), f"{out}/loans")
    terms = applications.select("loan_id", "base_interest_rate", "course_duration_months")
    loans_view = book.withColumnRenamed("sanctioned_amount", "loan_amount").join(terms, "loan_id")
    payments = write_table(_serviced_payments(loans_view, customers, as_of, seed), f"{out}/payments")
    register = write_table(recovery.collections_register(loans_view, payments, as_of), f"{out}/defaults_collections")
    tables = {
        "institutions": (institutions, "institution_id"),
        "customers": (customers, "customer_id"),
        "loans": (book, "loan_id"),
        "payments": (payments, "payment_id"),
        "defaults_collections": (register, "loan_id"),
    }
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
        for name, (df, key) in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result

