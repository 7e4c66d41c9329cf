"""Data-quality checks, load checks and previews of the lending tables."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.keys import once_per_key, row_fingerprint
from lendspark.rules import EXPECTED_MIX
from lendspark.schemas import KEYS


def loan_quality_profile(loans: DataFrame) -> DataFrame:
    """One row profiling the loan table as delivered: rows, NULL amounts and keys, customers, date range."""
    return loans.agg(
        F.lit("Data Quality Check").alias("validation_type"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("loan_amount").isNull()).cast("bigint").alias("null_loan_amounts"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customer_ids"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min("disbursement_date").alias("earliest_date"),
        F.max("disbursement_date").alias("latest_date"),
    )


def loans_with_borrowers(loans: DataFrame, customers: DataFrame, loan_cols: list[str], customer_cols: list[str]) -> DataFrame:
    """Loans (once per id) inner-joined to their borrower (once per id); orphan loans drop."""
    book = once_per_key(loans.select("loan_id", "customer_id", *loan_cols), "loan_id")
    people = once_per_key(customers.select("customer_id", *customer_cols), "customer_id")
    return book.join(people, "customer_id", "inner")


def business_rule_audit(loans: DataFrame, customers: DataFrame, status_col: str = "current_loan_status") -> DataFrame:
    """One row: loans above three incomes, the default rate, and instalments above the loan.

    With no joined loans the first two are NULL and the third is 0.
    """
    joined = loans_with_borrowers(loans, customers, ["loan_amount", "emi_amount", status_col], ["annual_income"])
    high = F.col("loan_amount") > F.lit(3) * F.col("annual_income")
    return joined.agg(
        F.lit("Business Rules Validation").alias("check_type"),
        F.sum(F.when(high, 1).otherwise(0)).cast("bigint").alias("high_risk_loans"),
        F.try_divide(
            F.lit(100.0) * F.count_if(F.col(status_col) == "Defaulted"), F.count(F.lit(1)).cast("double")
        ).alias("actual_default_rate"),
        F.count_if(F.col("emi_amount") > F.col("loan_amount")).cast("bigint").alias("invalid_emi_calculations"),
    )


def orphan_references(
    child: DataFrame, child_key: str, reference: str, parent: DataFrame, parent_key: str, name: str
) -> DataFrame:
    """Child rows (once per key), orphans, NULL references and distinct missing values of one relationship.

    Children are first counted per reference value (a partial aggregate, so a
    reference held by a third of the children is one row per task), and only
    those counts meet the parent keys.
    """
    per_value = (
        once_per_key(child.select(child_key, reference), child_key)
        .groupBy(reference)
        .agg(F.count(F.lit(1)).alias("_children"))
    )
    parents = parent.select(F.col(parent_key).alias("_parent")).distinct()
    joined = per_value.join(parents, F.col(reference) == F.col("_parent"), "left")
    orphan = F.col(reference).isNotNull() & F.col("_parent").isNull()
    return joined.agg(
        F.lit(name).alias("relationship"),
        F.coalesce(F.sum("_children"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_children"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col(reference).isNull(), F.col("_children"))), F.lit(0))
        .cast("bigint")
        .alias("null_references"),
        F.count_if(orphan).cast("bigint").alias("orphan_values"),
    )


def referential_integrity(
    customers: DataFrame, loans: DataFrame, payments: DataFrame, institutions: DataFrame, markets: DataFrame
) -> DataFrame:
    """Orphan counts for every relationship between the lending tables."""
    checks = [
        orphan_references(loans, "loan_id", "customer_id", customers, "customer_id",
                          "loans.customer_id -> customers.customer_id"),
        orphan_references(loans, "loan_id", "institution_id", institutions, "institution_id",
                          "loans.institution_id -> institutions.institution_id"),
        orphan_references(payments, "payment_id", "loan_id", loans, "loan_id", "payments.loan_id -> loans.loan_id"),
        orphan_references(customers, "customer_id", "current_city", markets, "city",
                          "customers.current_city -> markets.city"),
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


def _row_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct whole rows, and key statistics of one table.

    Rows are told apart by fingerprints, so only keys, fingerprints and counts are
    shuffled, however wide the table is. Copies of a row are counted before that.
    """
    versions = df.select(F.col(key).alias("_key"), row_fingerprint(df.columns).alias("_row")).groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("_key").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count("_key").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col("_versions") > 1).cast("bigint").alias("conflicting_keys"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows as delivered, distinct whole rows and distinct keys (first column) of each table."""
    parts = [
        _row_profile(df, df.columns[0]).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows", "distinct_keys"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Re-sent rows, repeated keys and keys with conflicting versions per feed."""
    parts = [
        _row_profile(df, KEYS.get(name, df.columns[0])).select(
            F.lit(name).alias("table_name"),
            "row_count",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            "repeated_keys",
            "conflicting_keys",
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lookup_key_check(lookups: Mapping[str, tuple[DataFrame, tuple[str, str]]]) -> DataFrame:
    """Rows, distinct and repeated key pairs, and rows with a NULL key part, per lookup."""
    parts = []
    for name, (df, (a, b)) in lookups.items():
        per_key = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.lit(name).alias("lookup_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
                F.coalesce(F.sum(F.when(F.col(a).isNull() | F.col(b).isNull(), F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("null_key_rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def customer_quality_profile(customers: DataFrame) -> DataFrame:
    """Counts of contact and profile defects in the customer master, once per customer."""
    people = once_per_key(
        customers.select(
            "customer_id", "mobile_number", "email", "current_city", "annual_income", "cibil_score", "kyc_status"
        ),
        "customer_id",
    )
    email = F.col("email")
    at_signs = F.length(email) - F.length(F.replace(email, F.lit("@"), F.lit("")))
    invalid = email.isNull() | (at_signs != 1) | F.lower(email).endswith("invalid")
    city = F.col("current_city")
    padded = city != F.regexp_replace(city, _EDGE_SPACE, "")
    return people.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("mobile_number").isNull()).cast("bigint").alias("null_mobile_numbers"),
        F.count_if(invalid).cast("bigint").alias("invalid_emails"),
        F.count_if(padded).cast("bigint").alias("padded_cities"),
        F.count_if(F.col("annual_income").isNull()).cast("bigint").alias("null_incomes"),
        F.count_if(F.col("cibil_score").isNull()).cast("bigint").alias("null_scores"),
        F.count_if(~F.coalesce(F.col("kyc_status") == "Verified", F.lit(False))).cast("bigint").alias(
            "kyc_not_verified"
        ),
    )


def table_preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct rows by ``key`` then the other columns.

    They are among the rows of the ``n`` smallest keys. Those are found first, from
    the key column alone; then only their rows are read whole, compared and sorted.
    """
    others = [c for c in df.columns if c != key]
    smallest = df.select(F.col(key).alias("_key")).distinct().orderBy(F.asc("_key")).limit(n)
    rows = df.join(F.broadcast(smallest), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return rows.distinct().orderBy(F.asc(key), *(F.asc(c) for c in others)).limit(n)


def loans_by_status(loans: DataFrame, column: str = "current_loan_status", value: str = "Defaulted") -> DataFrame:
    """One book of loans: rows whose ``column`` equals ``value`` exactly, once per loan."""
    if column not in ("loan_status", "current_loan_status"):
        raise ValueError("column must be loan_status or current_loan_status")
    return loans.where(F.col(column) == F.lit(value)).distinct()


def serviceable_loans(loans: DataFrame) -> DataFrame:
    """Disbursed loans that should be receiving instalments: Active, Closed or Defaulted."""
    return loans.where(
        F.col("current_loan_status").isin("Active", "Closed", "Defaulted") & F.col("disbursement_date").isNotNull()
    ).distinct()


def disbursement_lag_exceptions(loans: DataFrame, min_days: int = 15, max_days: int = 59) -> DataFrame:
    """Disbursed loans paid out before the application, outside the lag window, or without approval."""
    book = once_per_key(
        loans.select("loan_id", "application_date", "disbursement_date", "loan_status"), "loan_id"
    ).where(F.col("disbursement_date").isNotNull())
    lag = F.datediff("disbursement_date", "application_date")
    approved = F.coalesce(F.col("loan_status") == "Approved", F.lit(False))
    reason = (
        F.when(F.col("lag_days") < 0, "before application")
        .when(~approved, "not approved")
        .when((F.col("lag_days") < min_days) | (F.col("lag_days") > max_days), "lag out of range")
    )
    return (
        book.withColumn("lag_days", lag)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("loan_id", "application_date", "disbursement_date", "lag_days", "loan_status", "reason")
    )


def query_metrics(spark: SparkSession, job: Callable[[], DataFrame], name: str = "Portfolio Dashboard") -> DataFrame:
    """Run a job once and return its run log: name, finish time, rows returned and duration in ms.

    The clock starts before the job's plan is built and stops after every row
    of its result has been produced with all its columns, so the whole job is
    timed. The rows are counted on the way; nothing else reaches the driver.
    """
    started = time.time()
    seen = Observation()
    job().observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    finished, rows = time.time(), seen.get["rows"]
    return spark.createDataFrame(
        [(name, int(rows), max(0, int(round((finished - started) * 1000))), finished)],
        "query_name string, rows_processed bigint, execution_duration_ms bigint, _finished double",
    ).select(
        "query_name",
        F.timestamp_seconds(F.col("_finished")).alias("execution_time"),
        "rows_processed",
        "execution_duration_ms",
    )


def distribution_check(tables: Mapping[str, DataFrame], weights: Mapping = EXPECTED_MIX) -> DataFrame:
    """Observed share of each category beside its expected share, for the columns that ``weights`` names.

    ``weights`` maps table to column to category to weight. Each table is read
    once for all its columns. A category that is only expected has no records;
    one that is only observed has no expected share.
    """
    parts = []
    for name, columns in weights.items():
        key = KEYS[name]
        rows = once_per_key(tables[name].select(key, *columns), key)
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns]
        seen = rows.select(F.inline(F.array(*values))).groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("records"))
        parts.append(seen.select(F.lit(name).alias("table_name"), "*", F.lit(None).cast("double").alias("expected_share")))
    expected = [
        (name, column, str(category), 0, weight / sum(mix.values()))
        for name, columns in weights.items()
        for column, mix in columns.items()
        for category, weight in mix.items()
    ]
    found = next(iter(tables.values())).sparkSession.createDataFrame(
        expected, "table_name string, column_name string, category string, records bigint, expected_share double"
    )
    for part in parts:
        found = found.unionByName(part)
    merged = found.groupBy("table_name", "column_name", "category").agg(
        F.sum("records").alias("records"), F.max("expected_share").alias("expected_share")
    )
    total = F.sum("records").over(Window.partitionBy("table_name", "column_name"))
    return merged.withColumn("observed_share", F.try_divide(F.col("records").cast("double"), total)).select(
        "table_name",
        "column_name",
        "category",
        "records",
        "observed_share",
        "expected_share",
        (F.col("observed_share") - F.col("expected_share")).alias("difference"),
    )
