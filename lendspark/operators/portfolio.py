"""Portfolio reports over the loan book, the borrowers, the partner schools and the payment feed.

Shared plan rules: every feed is first reduced to the columns the report needs
and de-duplicated (one row per key); fact tables are pre-aggregated to the
grain of the smaller side before any join, so a join never carries more rows
than the dimension it meets, and skewed keys (a city holding a fifth of the
customers, the unallocated payment account) collapse in the map-side partial
aggregate instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.keys import once_per_key
from lendspark.functions.numeric import try_ratio
from lendspark.rules import SERVICEABLE_STATUSES, SERVICING_RULES, ServicingRules


def _rows(df: DataFrame, *cols: str) -> DataFrame:
    """One row per key (the first column) of the projection ``cols``."""
    return once_per_key(df.select(*cols), cols[0])


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _money_sum(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col).cast("decimal(25,2)")


# ---------------------------------------------------------------- default rates


def portfolio_default_rate(loans: DataFrame) -> DataFrame:
    """Headline default rate of the approved book: loans, defaulted, and the percentage."""
    book = _rows(loans, "loan_id", "loan_status", "current_loan_status").where(_is("loan_status", "Approved"))
    return book.agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(_is("current_loan_status", "Defaulted")).cast("bigint").alias("defaulted"),
    ).withColumn("default_rate_percent", F.try_divide(F.lit(100.0) * F.col("defaulted"), F.col("loans")))


def _serviced_by_institution(loans: DataFrame) -> DataFrame:
    serviced = _rows(loans, "loan_id", "institution_id", "current_loan_status", "loan_amount").where(
        F.col("current_loan_status").isin(*SERVICEABLE_STATUSES)
    )
    return serviced.groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(_is("current_loan_status", "Defaulted")).cast("bigint").alias("defaulted"),
        _money_sum("loan_amount").alias("disbursed"),
    )


def institution_default_rates(loans: DataFrame, institutions: DataFrame) -> DataFrame:
    """Observed default rate of each school's serviced loans against the rate it declared.

    Loans are aggregated per institution before they meet the institution
    table, so the join is between two tables of institution size.
    """
    per_school = _serviced_by_institution(loans)
    schools = institutions.select("institution_id", "institution_type", "default_rate_percentage")
    observed = F.lit(100.0) * F.col("defaulted") / F.col("loans")
    return per_school.join(schools, "institution_id", "inner").select(
        "institution_id",
        "institution_type",
        "loans",
        "defaulted",
        observed.alias("observed_default_rate_percentage"),
        F.col("default_rate_percentage").alias("declared"),
        (observed - F.col("default_rate_percentage")).alias("gap"),
        "disbursed",
    )


def default_rate_by_institution_type(loans: DataFrame, institutions: DataFrame) -> DataFrame:
    """Schools, mean declared rate, serviced loans, defaults and observed rate per school type."""
    per_school = _serviced_by_institution(loans).select("institution_id", "loans", "defaulted")
    schools = institutions.select("institution_id", "institution_type", "default_rate_percentage")
    per_type = (
        schools.join(per_school, "institution_id", "left")
        .groupBy("institution_type")
        .agg(
            F.count(F.lit(1)).alias("institutions"),
            F.avg("default_rate_percentage").alias("mean_declared_rate"),
            F.coalesce(F.sum("loans"), F.lit(0)).cast("bigint").alias("loans"),
            F.coalesce(F.sum("defaulted"), F.lit(0)).cast("bigint").alias("defaulted"),
        )
    )
    return per_type.withColumn(
        "observed_rate", F.try_divide(F.lit(100.0) * F.col("defaulted"), F.col("loans").cast("double"))
    )


def vintage_default_rates(loans: DataFrame) -> DataFrame:
    """Default and closure counts and the default rate per application-quarter cohort of approved loans."""
    book = _rows(loans, "loan_id", "loan_status", "application_date", "loan_amount", "current_loan_status").where(
        _is("loan_status", "Approved")
    )
    statuses = {"defaulted": "Defaulted", "closed": "Closed", "active": "Active", "sanctioned": "Sanctioned"}
    return (
        book.groupBy(
            F.year("application_date").alias("cohort_year"), F.quarter("application_date").alias("cohort_quarter")
        )
        .agg(
            F.count(F.lit(1)).alias("loans"),
            _money_sum("loan_amount").alias("disbursed"),
            *(F.count_if(_is("current_loan_status", v)).cast("bigint").alias(k) for k, v in statuses.items()),
        )
        .withColumn("default_rate", F.col("defaulted") / F.col("loans"))
    )


# ---------------------------------------------------------------- borrowers and cities


def top_cities(customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most customers, ties by city with NULL last; ``rank`` 1..k."""
    per_city = (
        _rows(customers, "customer_id", "current_city")
        .groupBy("current_city")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    order = [F.desc("customers"), F.asc_nulls_last("current_city")]
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "current_city", "customers"
    ).orderBy("rank")


def city_portfolio_summary(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrowers, loans, approvals, disbursed value and default share per borrower city."""
    book = _rows(loans, "loan_id", "customer_id", "loan_status", "loan_amount", "current_loan_status")
    per_customer = book.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(_is("loan_status", "Approved")).alias("approved_loans"),
        F.sum("loan_amount").alias("disbursed_amount"),
        F.count_if(_is("current_loan_status", "Defaulted")).alias("defaulted_loans"),
        F.count_if(F.col("current_loan_status").isin(*SERVICEABLE_STATUSES)).alias("_serviced"),
    )
    joined = _rows(customers, "customer_id", "current_city").join(per_customer, "customer_id", "inner")
    return joined.groupBy("current_city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("loans").cast("bigint").alias("loans"),
        F.sum("approved_loans").cast("bigint").alias("approved_loans"),
        _money_sum("disbursed_amount").alias("disbursed_amount"),
        F.sum("defaulted_loans").cast("bigint").alias("defaulted_loans"),
        F.try_divide(F.lit(100.0) * F.sum("defaulted_loans"), F.sum("_serviced").cast("double")).alias(
            "default_rate_percent"
        ),
    )


def borrower_concentration(loans: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` borrowers with the largest approved exposure and their share of the whole book.

    The book total is a scalar subquery, evaluated once and inlined.
    """
    book = _rows(loans, "loan_id", "customer_id", "loan_status", "loan_amount").where(_is("loan_status", "Approved"))
    per_customer = book.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), _money_sum("loan_amount").alias("exposure")
    )
    total = book.select(F.sum("loan_amount").cast("double")).scalar()
    order = [F.desc("exposure"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "loans",
        "exposure",
        F.try_divide(F.col("exposure").cast("double"), total).alias("share_of_book"),
    ).orderBy("rank")


def kyc_exposure(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Approved exposure by the borrower's KYC status; orphans and NULL status form the NULL group."""
    book = _rows(loans, "loan_id", "customer_id", "loan_status", "loan_amount").where(_is("loan_status", "Approved"))
    per_customer = book.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("exposure")
    )
    kyc = _rows(customers, "customer_id", "kyc_status")
    return (
        per_customer.join(kyc, "customer_id", "left")
        .groupBy("kyc_status")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("loans").cast("bigint").alias("loans"),
            _money_sum("exposure").alias("exposure"),
        )
    )


def loan_purpose_mix(loans: DataFrame) -> DataFrame:
    """Applications, approvals, approval rate, mean request and disbursed amount per purpose."""
    book = _rows(loans, "loan_id", "loan_purpose", "loan_status", "requested_amount", "loan_amount")
    approved = _is("loan_status", "Approved")
    return book.groupBy("loan_purpose").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(approved).cast("bigint").alias("approved"),
        F.try_divide(
            F.count_if(approved).cast("double"),
            F.count_if(F.col("loan_status").isin("Approved", "Rejected")).cast("double"),
        ).alias("approval_rate"),
        F.avg(F.col("requested_amount").cast("double")).alias("mean_requested"),
        F.coalesce(_money_sum(F.when(approved, F.col("loan_amount"))), F.lit(0).cast("decimal(25,2)")).alias(
            "disbursed"
        ),
    )


def customer_loan_history(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per borrower: applications, approvals, disbursed amount, first and last application, any default."""
    book = _rows(loans, "loan_id", "customer_id", "loan_status", "loan_amount", "application_date", "current_loan_status")
    per_customer = book.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(_is("loan_status", "Approved")).cast("bigint").alias("approved"),
        _money_sum("loan_amount").alias("disbursed"),
        F.min("application_date").alias("first_application"),
        F.max("application_date").alias("last_application"),
        F.bool_or(_is("current_loan_status", "Defaulted")).alias("ever_defaulted"),
    )
    people = _rows(customers, "customer_id")
    return people.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
        F.coalesce("approved", F.lit(0)).cast("bigint").alias("approved"),
        F.coalesce("disbursed", F.lit(0).cast("decimal(25,2)")).alias("disbursed"),
        "first_application",
        "last_application",
        F.coalesce("ever_defaulted", F.lit(False)).alias("ever_defaulted"),
    )


def inactive_partner_lending(loans: DataFrame, institutions: DataFrame) -> DataFrame:
    """Approved, disbursed loans through unknown or non-active partner schools, or before the partnership began."""
    book = _rows(loans, "loan_id", "institution_id", "loan_status", "disbursement_date", "loan_amount").where(
        _is("loan_status", "Approved") & F.col("disbursement_date").isNotNull()
    )
    schools = institutions.select(
        F.col("institution_id").alias("_school"), "partnership_status", "partnership_start_date"
    )
    joined = book.join(schools, F.col("institution_id") == F.col("_school"), "left")
    unknown = F.col("_school").isNull()
    inactive = ~F.coalesce(_is("partnership_status", "Active"), F.lit(False))
    early = F.col("partnership_start_date") > F.col("disbursement_date")
    reason = (
        F.when(unknown, "unknown institution")
        .when(inactive, "partnership not active")
        .when(early, "before partnership start")
    )
    return joined.select(
        "loan_id", "institution_id", "disbursement_date", "loan_amount", "partnership_status", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def institution_concentration(loans: DataFrame, institutions: DataFrame) -> DataFrame:
    """Share of the approved book per partner school, per school type and overall, with the largest school of each.

    Loans are summed per school first; the three levels are grouping sets over those sums.
    """
    approved = _rows(loans, "loan_id", "loan_status", "institution_id", "loan_amount").where(_is("loan_status", "Approved"))
    per_school = approved.groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("loans"), _money_sum("loan_amount").alias("exposure")
    )
    schools = per_school.join(institutions.select("institution_id", "institution_type"), "institution_id", "left").withColumn(
        "largest", F.struct("exposure", (-F.col("institution_id")).alias("negative_id"))
    )
    kind, school = F.col("institution_type"), F.col("institution_id")
    levels = schools.groupingSets([[kind, school], [kind], []], kind, school).agg(
        F.grouping_id().alias("grouping"),
        F.sum("loans").alias("loans"),
        _money_sum("exposure").alias("exposure"),
        F.max("largest").alias("largest"),
    )
    book = per_school.agg(F.sum("exposure")).scalar()
    return levels.select(
        F.when(F.col("grouping") == 0, "institution").when(F.col("grouping") == 1, "type").otherwise("book").alias("level"),
        "institution_type",
        "institution_id",
        "loans",
        "exposure",
        try_ratio(F.col("exposure"), book).alias("share_of_book"),
        (-F.col("largest.negative_id")).alias("largest_institution_id"),
        F.col("largest.exposure").alias("largest_exposure"),
    )


# ---------------------------------------------------------------- payment feed summaries


def monthly_collections(payments: DataFrame) -> DataFrame:
    """Cash collected, failed and pending counts, and unallocated receipts per calendar month."""
    feed = _rows(payments, "payment_id", "payment_date", "payment_amount", "payment_status")
    ok, unalloc = _is("payment_status", "Successful"), _is("payment_status", "Unallocated")
    zero = F.lit(0).cast("decimal(25,2)")
    per_month = feed.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.coalesce(_money_sum(F.when(ok, F.col("payment_amount"))), zero).alias("collected"),
        F.count_if(ok).cast("bigint").alias("collected_count"),
        F.count_if(_is("payment_status", "Failed")).cast("bigint").alias("failed_count"),
        F.count_if(_is("payment_status", "Pending")).cast("bigint").alias("pending_count"),
        F.coalesce(_money_sum(F.when(unalloc, F.col("payment_amount"))), zero).alias("unallocated"),
    )
    return per_month.withColumn(
        "unallocated_share",
        try_ratio(F.col("unallocated"), F.col("collected") + F.col("unallocated")),
    )


def payment_status_counts(payments: DataFrame, by: str = "payment_status") -> DataFrame:
    """Payments per status, largest first, ties by status with NULL last."""
    return (
        _rows(payments, "payment_id", by)
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("payments"))
        .orderBy(F.desc("payments"), F.asc_nulls_last(by))
    )


def payment_method_distribution(
    payments: DataFrame, rules: ServicingRules = SERVICING_RULES
) -> DataFrame:
    """Observed payment-method shares beside the expected mix.

    The observed counts are one row per method; the expected weights are a
    five-row rule table, so both sides of the full outer join are tiny.
    """
    spark = payments.sparkSession
    weight_sum = sum(w for _, w in rules.method_weights)
    expected = spark.createDataFrame(
        [(m, w / weight_sum) for m, w in rules.method_weights], "payment_method string, expected_share double"
    )
    observed = _rows(payments, "payment_id", "payment_method").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments")
    )
    total = F.sum("payments").over(Window.partitionBy(F.lit(1)))
    both = observed.join(F.broadcast(expected), observed["payment_method"].eqNullSafe(expected["payment_method"]), "full")
    return both.select(
        F.coalesce(observed["payment_method"], expected["payment_method"]).alias("payment_method"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        "expected_share",
    ).select(
        "payment_method",
        "payments",
        (F.col("payments") / total).alias("observed_share"),
        "expected_share",
        ((F.col("payments") / total) - F.col("expected_share")).alias("difference"),
    )
