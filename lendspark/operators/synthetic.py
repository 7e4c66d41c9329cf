"""Repeatable synthetic lending tables at any scale.

Rows come from ``spark.range`` and column expressions only: every value is a
keyed draw on the row's own id (``lendspark.functions.draws``), so a table is
the same whatever the partitioning, any partition can be recomputed after a
lost executor, and generation runs on every executor at once. Distributions
that describe the lender's own books (city shares, incomes, institution types)
are measured from given tables with Spark, so the generated tables grow and
look like them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.draws import keyed_uniform
from lendspark.functions.keys import once_per_key
from lendspark.operators.market import assign_markets
from lendspark.operators.weighted_choice import alias_table, choose_weighted, running_sums
from lendspark.rules import SEED

# Configured category mixes (relative weights).
GENDERS = (("M", 0.6), ("F", 0.4))
EMPLOYMENT = (
    ("Student", 0.45),
    ("Part-time Employee", 0.20),
    ("Full-time Employee", 0.25),
    ("Self-employed", 0.08),
    ("Unemployed", 0.02),
)
PROFILES = (("excellent", 0.20), ("good", 0.45), ("fair", 0.25), ("poor", 0.10))
KYC = (("Verified", 0.85), ("Pending", 0.12), ("Rejected", 0.03))
PURPOSES = (
    ("Tuition Fee", 0.60),
    ("Hostel Fee", 0.15),
    ("Equipment", 0.10),
    ("Books & Stationery", 0.05),
    ("Examination Fee", 0.05),
    ("Living Expenses", 0.05),
)
COURSE_MONTHS = ((12, 0.1), (24, 0.2), (36, 0.3), (48, 0.3), (60, 0.1))
PARTNERSHIP = (("Active", 0.85), ("Inactive", 0.10), ("Under Review", 0.05))
# Bureau score per profile: floor(base + width * u).
SCORE_RANGES = (("excellent", 750, 100), ("good", 650, 99), ("fair", 550, 99))
SCORE_OTHER = (300, 249)
APPLICATION_WINDOW = (dt.date(2019, 1, 1), dt.date(2024, 6, 30))
BIRTH_WINDOW = (dt.date(1988, 1, 1), dt.date(2006, 12, 31))
NULL_MOBILE_SHARE = 0.05
INVALID_EMAIL_SHARE = 0.03


# ---------------------------------------------------------------- column generators


def weighted_category(key: Column, weights, tag: str, seed: int = SEED) -> Column:
    """A category drawn with relative ``weights`` ((value, weight) pairs) by comparing u to cumulative shares."""
    total = float(sum(w for _, w in weights))
    u = keyed_uniform(key, tag, seed)
    expr, cumulative = None, 0.0
    items = list(weights)
    for value, weight in items[:-1]:
        cumulative += weight / total
        expr = F.when(u < cumulative, F.lit(value)) if expr is None else expr.when(u < cumulative, F.lit(value))
    last = F.lit(items[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_range(key: Column, low: int, high: int, tag: str, seed: int = SEED) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(keyed_uniform(key, tag, seed) * F.lit(high - low + 1))).cast("bigint")


def uniform_date(key: Column, start: dt.date, end: dt.date, tag: str, seed: int = SEED) -> Column:
    """A uniform date in [start, end]."""
    return F.date_add(F.lit(start), uniform_range(key, 0, (end - start).days, tag, seed).cast("int"))


def bounded_normal(key: Column, mean: Column | float, sd: Column | float, low: float, high: float, tag: str,
                   seed: int = SEED) -> Column:
    """A normal draw (Box-Muller on two keyed uniforms) clamped to [low, high]."""
    u1 = keyed_uniform(key, f"{tag}:a", seed)
    u2 = keyed_uniform(key, f"{tag}:b", seed)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd = sd if isinstance(sd, Column) else F.lit(float(sd))
    return F.least(F.greatest(mean + sd * z, F.lit(float(low))), F.lit(float(high)))


def digits(key: Column, count: int, tag: str, seed: int = SEED) -> Column:
    """``count`` keyed decimal digits as text."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")), 256)
    return F.substring(F.conv(F.substring(hashed, 1, 15), 16, 10), 1, count)


def pattern_identifiers(key: Column, seed: int = SEED) -> dict[str, Column]:
    """Application number, phone, email, tax id and national id of fixed shape."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def letter(tag: str) -> Column:
        return F.substring(F.lit(letters), (uniform_range(key, 0, 25, tag, seed) + 1).cast("int"), 1)

    return {
        "application_number": F.concat(F.lit("APPL"), F.lpad(digits(key, 8, "appl", seed), 8, "0")),
        "mobile_number": F.concat(uniform_range(key, 6, 9, "mobile-lead", seed).cast("string"),
                                  F.lpad(digits(key, 9, "mobile", seed), 9, "0")),
        "email": F.concat(F.lit("customer"), key.cast("string"), F.lit("@example.com")),
        "pan_number": F.concat(*(letter(f"pan{i}") for i in range(5)), F.lpad(digits(key, 4, "pan-digits", seed), 4, "0"),
                               letter("pan-last")),
        "aadhar_number": F.lpad(digits(key, 12, "aadhar", seed), 12, "0"),
    }


# ---------------------------------------------------------------- customers


def city_profile(customers: DataFrame, markets: DataFrame | None = None) -> DataFrame:
    """Number of customers, state, and mean and deviation of income per city, measured from a customer table.

    With ``markets`` also the ``tier`` of the market that the city belongs to.
    """
    people = once_per_key(customers.select("customer_id", "current_city", "current_state", "annual_income"), "customer_id")
    per_city = people.where(F.col("current_city").isNotNull()).groupBy("current_city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.mode("current_state", deterministic=True).alias("current_state"),
        F.avg(F.col("annual_income").cast("double")).alias("income_mean"),
        F.coalesce(F.stddev(F.col("annual_income").cast("double")), F.lit(0.0)).alias("income_sd"),
    )
    if markets is None:
        return per_city
    homes = per_city.select(F.xxhash64("current_city").alias("customer_id"), "current_city", "current_state")
    tiers = assign_markets(homes, markets).select(F.col("customer_id").alias("_city"), "tier")
    return per_city.join(tiers, F.xxhash64("current_city") == F.col("_city"), "left").drop("_city")


def synthetic_customers(spark: SparkSession, n: int, cities: DataFrame, seed: int = SEED) -> DataFrame:
    """``n`` customers with the measured city mix and incomes and the configured profile, score and defect mixes.

    Cities are drawn by their number of customers from an alias table.
    """
    key = F.col("customer_id")
    base = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    placed = choose_weighted(base, "customer_id", alias_table(cities, "current_city", "customers"), "city", "_home", seed).select(
        "customer_id", "_home.current_city", "_home.current_state", "_home.income_mean", "_home.income_sd"
    )
    profile = weighted_category(key, PROFILES, "profile", seed)
    ids = pattern_identifiers(key, seed)
    score_u = keyed_uniform(key, "score", seed)
    score = F.when(F.col("customer_profile") == "excellent", F.floor(F.lit(750) + F.lit(100) * score_u))
    for name, lo, width in SCORE_RANGES[1:]:
        score = score.when(F.col("customer_profile") == name, F.floor(F.lit(lo) + F.lit(width) * score_u))
    score = score.otherwise(F.floor(F.lit(SCORE_OTHER[0]) + F.lit(SCORE_OTHER[1]) * score_u)).cast("int")
    income = F.abs(bounded_normal(key, F.col("income_mean"), F.col("income_sd"), -1e12, 1e12, "income", seed))
    mobile_null = keyed_uniform(key, "mobile-null", seed) < F.lit(NULL_MOBILE_SHARE)
    bad_email = keyed_uniform(key, "email-bad", seed) < F.lit(INVALID_EMAIL_SHARE)
    staged = placed.withColumns({"customer_profile": profile, **ids})
    return staged.select(
        "customer_id",
        "application_number",
        F.concat(F.lit("Customer "), key.cast("string")).alias("full_name"),
        uniform_date(key, *BIRTH_WINDOW, "dob", seed).alias("date_of_birth"),
        weighted_category(key, GENDERS, "gender", seed).alias("gender"),
        F.when(mobile_null, F.lit(None).cast("string")).otherwise(F.col("mobile_number")).alias("mobile_number"),
        F.when(bad_email, F.concat(F.col("email"), F.lit("invalid"))).otherwise(F.col("email")).alias("email"),
        "pan_number",
        "aadhar_number",
        "current_city",
        "current_state",
        weighted_category(key, EMPLOYMENT, "employment", seed).alias("employment_type"),
        "customer_profile",
        uniform_date(key, *APPLICATION_WINDOW, "registered", seed).alias("registration_date"),
        weighted_category(key, KYC, "kyc", seed).alias("kyc_status"),
        F.round(income, 2).cast("decimal(15,2)").alias("annual_income"),
        score.alias("cibil_score"),
    )


# ---------------------------------------------------------------- institutions


def institution_type_profile(institutions: DataFrame) -> DataFrame:
    """Count, mean declared default rate and ranking range per institution type, measured from a table."""
    return institutions.groupBy("institution_type").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.avg("default_rate_percentage").alias("mean_default_rate"),
        F.min("nirf_ranking").alias("rank_low"),
        F.max("nirf_ranking").alias("rank_high"),
    )


def synthetic_institutions(
    spark: SparkSession, types: DataFrame, cities: DataFrame, scale: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Expand each institution type into ``scale ×`` its count of schools, spread over all executors.

    Ids 1..N come from ``spark.range``; a school's type is the type whose
    cumulative id range holds it, found by a join on blocks of ids, so no
    type's schools are generated in one task.
    """
    ranges = types.withColumn("_n", F.greatest(F.lit(1), F.round(F.col("institutions") * F.lit(scale))).cast("bigint"))
    ordered = Window.orderBy("institution_type").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("_end", F.sum("_n").over(ordered)).withColumn("_start", F.col("_end") - F.col("_n") + 1)
    total = ranges.select(F.max("_end")).first()[0]
    block = 1024
    expanded = ranges.withColumn(
        "_block", F.explode(F.sequence(F.floor((F.col("_start") - 1) / block), F.floor((F.col("_end") - 1) / block)))
    )
    key = F.col("institution_id")
    schools = spark.range(1, int(total) + 1).withColumnRenamed("id", "institution_id")
    schools = schools.withColumn("_block", F.floor((key - 1) / block))
    typed = schools.join(expanded, "_block", "inner").where(
        (key >= F.col("_start")) & (key <= F.col("_end"))
    )
    # Schools stand where customers live, in proportion to their number.
    placed = choose_weighted(typed, "institution_id", alias_table(cities, "current_city", "customers"), "school-city", "_home", seed)
    rank = F.when(
        F.col("rank_low").isNotNull(),
        F.col("rank_low") + F.floor(keyed_uniform(key, "rank", seed) * (F.col("rank_high") - F.col("rank_low") + 1)),
    ).cast("int")
    return placed.select(
        "institution_id",
        F.format_string("%s %d", F.col("institution_type"), key).alias("institution_name"),
        F.format_string("INST%06d", key).alias("institution_code"),
        "institution_type",
        F.col("_home.current_city").alias("city"),
        F.col("_home.current_state").alias("state"),
        (F.col("_home.tier") if "tier" in cities.columns else F.lit(None).cast("string")).alias("tier_classification"),
        uniform_range(key, 1950, 2020, "founded", seed).cast("int").alias("establishment_year"),
        rank.alias("nirf_ranking"),
        F.round(bounded_normal(key, 85.0, 15.0, 30.0, 100.0, "placement", seed), 1).alias("placement_percentage"),
        F.round(bounded_normal(key, 600000.0, 200000.0, 0.0, 1e9, "package", seed)).cast("bigint").alias("average_package"),
        F.date_sub(F.lit(APPLICATION_WINDOW[1]), uniform_range(key, 0, 5 * 365, "partner-since", seed).cast("int")).alias(
            "partnership_start_date"
        ),
        weighted_category(key, PARTNERSHIP, "partnership", seed).alias("partnership_status"),
        F.round(F.greatest(bounded_normal(key, F.coalesce(F.col("mean_default_rate"), F.lit(5.0)), 2.0, 0.0, 100.0,
                                          "declared-rate", seed), F.lit(0.0)), 2).alias("default_rate_percentage"),
        F.concat(F.lit("Contact "), key.cast("string")).alias("contact_person_name"),
        F.format_string("contact%d@example.edu", key).alias("contact_email"),
        F.concat(F.lit("9"), F.lpad(digits(key, 9, "school-phone", seed), 9, "0")).alias("contact_phone"),
    )


# ---------------------------------------------------------------- applications

APPLICATION_COLUMNS = [
    "loan_id",
    "loan_application_number",
    "customer_id",
    "requested_amount",
    "base_interest_rate",
    "application_date",
    "institution_id",
    "loan_purpose",
    "course_duration_months",
]


def dense_index(df: DataFrame, key: str, name: str = "_index") -> DataFrame:
    """Number the rows of ``df`` 0..N-1 in ``key`` order without moving them to one task."""
    return running_sums(df, [key], {name: F.lit(1)}).withColumn(name, F.col(name) - 1)


def synthetic_applications(customers: DataFrame, institutions: DataFrame, seed: int = SEED) -> DataFrame:
    """Loan applications of existing customers at existing institutions.

    Each customer applies one to three times (mean 1.4, a repeat-borrower
    tail); the institution is drawn uniformly by joining a keyed index into a
    dense numbering of the institution table on the number.
    """
    people = once_per_key(customers.select("customer_id"), "customer_id")
    count_u = keyed_uniform(F.col("customer_id"), "applications", seed)
    apps = people.select(
        "customer_id",
        F.explode(F.sequence(F.lit(1), F.when(count_u < 0.7, 1).when(count_u < 0.9, 2).otherwise(3))).alias("_k"),
    ).withColumn("loan_id", F.col("customer_id") * F.lit(10) + F.col("_k"))
    schools = dense_index(once_per_key(institutions.select("institution_id"), "institution_id"), "institution_id")
    n_schools = schools.select(F.count(F.lit(1))).scalar()
    key = F.col("loan_id")
    apps = apps.withColumn("_index", F.floor(keyed_uniform(key, "school", seed) * F.lit(n_schools)).cast("bigint"))
    joined = apps.join(schools, "_index", "inner")
    return joined.select(
        "loan_id",
        F.concat(F.lit("LOAN"), F.lpad(digits(key, 10, "loan-number", seed), 10, "0")).alias("loan_application_number"),
        "customer_id",
        F.round(bounded_normal(key, 400000.0, 300000.0, 50000.0, 2500000.0, "requested", seed), 2)
        .cast("decimal(15,2)")
        .alias("requested_amount"),
        F.round(bounded_normal(key, 12.0, 2.5, 7.5, 18.0, "rate", seed), 3).cast("decimal(6,3)").alias("base_interest_rate"),
        uniform_date(key, *APPLICATION_WINDOW, "applied", seed).alias("application_date"),
        "institution_id",
        weighted_category(key, PURPOSES, "purpose", seed).alias("loan_purpose"),
        weighted_category(key, COURSE_MONTHS, "course", seed).cast("int").alias("course_duration_months"),
    )
