"""Market expansion: presence, sizing, scoring, valuation and the board plan.

The pipeline is ``market_penetration`` (one aggregation over markets, customers,
loans and yearly indicators) → ``prioritize_markets`` (pure projections) →
``board_report`` (a roll-up of at most four tiers).

Plan shape. ``markets`` and ``indicators`` are hand-kept lookups of tens of
rows, so both are broadcast into the fact joins; the skewed ``Others`` city of
the customer table never moves in a shuffle. The customer-loan join shuffles on
``customer_id`` and the market aggregation runs in two steps that reuse that
partitioning — per (market row, customer), then per market row with a map-side
partial aggregate — so the only
other exchange carries a handful of partial rows per task. Markets without any
customer are added back from the broadcast lookup with an anti join on city.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match
from lendspark.functions.keys import loose_text, once_per_key
from lendspark.rules import BUDGET_SHARES, CITY_ALIASES, COMPLEXITY, EXPANSION_BUDGET, FUNDING, MARKET_RULES, NO_FUNDING, TIMELINE, MarketRules

MARKET_COLUMNS = [
    "state",
    "city",
    "tier_classification",
    "population_18_35",
    "higher_education_enrollment",
    "average_household_income",
    "unemployment_rate",
]
INDICATOR_VALUES = ["gdp_growth_rate", "inflation_rate", "employment_rate", "education_expenditure_percentage"]
MARKET_GRAIN = MARKET_COLUMNS + INDICATOR_VALUES

PRESENCE_COLUMNS = [
    "our_customers",
    "our_loans",
    "our_portfolio_value",
    "our_avg_loan_size",
    "our_default_rate",
    "our_avg_processing_time",
]
SIZING_COLUMNS = ["addressable_market_size", "estimated_avg_loan_demand", "estimated_market_penetration"]


# ---------------------------------------------------------------- filters


def eligible_markets(markets: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Markets with enough higher-education enrollment to consider."""
    return markets.where(F.col("higher_education_enrollment") >= rules.min_enrollment)


def viable_markets(scored: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Scored market rows at or above the minimum attractiveness score."""
    return scored.where(F.col("market_attractiveness_score") >= rules.min_viable_score)


# ---------------------------------------------------------------- sizing


def _enrollment_share(share: Decimal) -> Column:
    return F.col("higher_education_enrollment").cast("decimal(12,0)") * F.lit(share)


def _sizing_columns(rules: MarketRules) -> dict[str, Column]:
    income = F.col("average_household_income").cast("decimal(12,0)") * F.lit(rules.loan_demand_share)
    return {
        "addressable_market_size": F.round(_enrollment_share(rules.addressable_share), 0).cast("bigint"),
        "estimated_avg_loan_demand": F.round(income, 0).cast("bigint"),
    }


def _penetration_column(rules: MarketRules) -> Column:
    addressable = _enrollment_share(rules.addressable_share)
    share = first_match(
        ((F.col("tier_classification") == tier, F.lit(s)) for tier, s in rules.penetration),
        F.lit(rules.penetration_other),
    )
    return F.round(addressable * share, 0).cast("bigint")


def market_sizing(markets: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Addressable students (enrollment × 0.35) and average loan demand (income × 0.6), whole numbers.

    Exact decimal products, rounded half away from zero.
    """
    return markets.withColumns(_sizing_columns(rules))


def competitor_penetration(markets: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Students already served by competitors: addressable × a tier share, rounded once."""
    return markets.withColumn("estimated_market_penetration", _penetration_column(rules))


def size_markets(markets: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Addressable size, loan demand and competitor penetration in one projection."""
    return markets.withColumns({**_sizing_columns(rules), "estimated_market_penetration": _penetration_column(rules)})


# ---------------------------------------------------------------- presence


def _customer_cities(customers: DataFrame) -> DataFrame:
    return once_per_key(customers.select("customer_id", "current_city"), "customer_id", by="customer_id")


def _loan_facts(loans: DataFrame) -> DataFrame:
    cols = ["loan_id", "customer_id", "loan_amount", "application_date", "disbursement_date", "current_loan_status"]
    return once_per_key(loans.select(*cols), "loan_id", by="customer_id")


def market_customers(markets: DataFrame, customers: DataFrame, placed: DataFrame | None = None) -> DataFrame:
    """Customers of each market, matched on ``city = current_city`` exactly, state ignored.

    With ``placed``, a result of ``assign_markets``, customers belong to the state and
    city named there instead. Inner join with the lookup broadcast; markets without
    customers are added back by the aggregation, so no market row is lost.
    """
    if placed is not None:
        homes = placed.where(F.col("market_city").isNotNull()).select("customer_id", "market_city", F.col("state").alias("_market_state"))
        same = (F.col("market_city") == F.col("city")) & (F.col("_market_state") == F.col("state"))
        return homes.join(F.broadcast(markets), same, "inner").drop("market_city", "_market_state")
    return _customer_cities(customers).join(
        F.broadcast(markets), F.col("current_city") == F.col("city"), "inner"
    ).drop("current_city")


def customer_loans(market_customers_df: DataFrame, loans: DataFrame) -> DataFrame:
    """Each customer's loans; customers without loans keep one row of NULL loan columns."""
    return market_customers_df.join(_loan_facts(loans), "customer_id", "left")


def loan_year_indicators(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Economic indicators of the market state in the loan's disbursement year.

    No loan or no date gives NULL indicators, so a city splits into one group
    per distinct indicator tuple its loans meet. Repeated indicator rows count once.
    """
    ind = indicators.select(
        F.col("state").alias("_ind_state"), F.col("year").alias("_ind_year"), *INDICATOR_VALUES
    ).distinct()
    cond = (F.col("state") == F.col("_ind_state")) & (F.year("disbursement_date") == F.col("_ind_year"))
    return df.join(F.broadcast(ind), cond, "left").drop("_ind_state", "_ind_year")


def _presence_aggregate(markets: DataFrame, joined: DataFrame, grain: list[str], status_col: str) -> DataFrame:
    """Presence figures over joined rows, and a row of zeros for each market without any.

    Rows are one per loan, or per customer without loans. Customers are counted where the
    join left them, partitioned by ``customer_id``. Only one partial row per
    market and task is shuffled after that.
    """
    days = F.datediff("disbursement_date", "application_date")
    per_customer = joined.groupBy(*grain, "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("loan_id").alias("_loans"),
        F.count_if(F.col(status_col) == "Defaulted").alias("_defaulted"),
        F.sum("loan_amount").alias("_amount"),
        F.count("loan_amount").alias("_amount_n"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_days_n"),
    )
    per_market = per_customer.groupBy(*grain).agg(
        F.count("customer_id").alias("our_customers"),
        F.sum("_loans").alias("our_loans"),
        F.sum("_amount").cast("decimal(25,2)").alias("our_portfolio_value"),
        *(F.sum(c).alias(c) for c in ("_amount_n", "_rows", "_defaulted", "_days", "_days_n")),
    )
    # Markets without customers come from the lookup.
    listed = markets.select(*(F.col(c).alias(f"_{c}") for c in MARKET_COLUMNS))
    same = reduce(and_, (F.col(f"_{c}").eqNullSafe(F.col(c)) for c in MARKET_COLUMNS))
    kept = listed.join(per_market, same, "left")
    return kept.select(
        *(F.col(f"_{c}").alias(c) if c in MARKET_COLUMNS else F.col(c) for c in grain),
        F.coalesce(F.col("our_customers"), F.lit(0)).cast("bigint").alias("our_customers"),
        F.coalesce(F.col("our_loans"), F.lit(0)).cast("bigint").alias("our_loans"),
        "our_portfolio_value",
        F.try_divide(F.col("our_portfolio_value").cast("double"), F.col("_amount_n").cast("double")).alias(
            "our_avg_loan_size"
        ),
        F.when(F.col("_rows") > 0, F.round(F.lit(100.0) * F.col("_defaulted") / F.col("_rows"), 2))
        .otherwise(F.lit(0.0))
        .alias("our_default_rate"),
        F.when(F.col("_days_n") > 0, F.expr("_days div _days_n")).cast("bigint").alias("our_avg_processing_time"),
    )


def market_presence(
    markets: DataFrame,
    customers: DataFrame,
    loans: DataFrame,
    indicators: DataFrame | None = None,
    status_col: str = "current_loan_status",
    placed: DataFrame | None = None,
) -> DataFrame:
    """Distinct customers and loans, portfolio value, mean loan, default rate and processing days.

    With ``indicators`` the grain is the market row plus the indicator tuple of
    each loan's disbursement year; without, one row per market row. The default
    rate is the percentage of joined rows (customers without loans included)
    whose ``status_col`` is ``Defaulted``, to 2 places; 0 for an empty market.
    Every market row appears once, also one without customers. Repeated lookup rows
    change nothing. ``placed`` says where customers belong, as in ``market_customers``.
    """
    markets = markets.select(*MARKET_COLUMNS).distinct()
    matched = customer_loans(market_customers(markets, customers, placed), loans)
    grain = MARKET_COLUMNS
    if indicators is not None:
        matched = loan_year_indicators(matched, indicators)
        grain = MARKET_GRAIN
    facts = ["customer_id", "loan_id", "loan_amount", "application_date", "disbursement_date", status_col]
    return _presence_aggregate(markets, matched.select(*grain, *facts), grain, status_col)


def market_penetration(
    markets: DataFrame,
    customers: DataFrame,
    loans: DataFrame,
    indicators: DataFrame,
    rules: MarketRules = MARKET_RULES,
    status_col: str = "current_loan_status",
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Presence, performance and opportunity per eligible market and indicator tuple.

    With ``aliases`` (from a customer's city to a market city; may be empty) customers are
    placed by ``assign_markets``: spellings that differ by case or outer white space
    and aliases find their market. Without, only exact spellings do.
    """
    eligible = eligible_markets(markets, rules)
    placed = None if aliases is None else assign_markets(customers, markets, aliases)
    present = market_presence(eligible, customers, loans, indicators, status_col, placed)
    return size_markets(present, rules).select(*MARKET_GRAIN, *PRESENCE_COLUMNS, *SIZING_COLUMNS)


# ---------------------------------------------------------------- scoring


def size_score(rules: MarketRules = MARKET_RULES) -> Column:
    """Points for addressable size."""
    size = F.col("addressable_market_size")
    return first_match(((size >= low, pts) for low, pts in rules.size_bands), rules.size_other)


def economy_score(rules: MarketRules = MARKET_RULES) -> Column:
    """Points for GDP growth with the market's unemployment; NULL growth or unemployment fails."""
    growth, unemployment = F.col("gdp_growth_rate"), F.col("unemployment_rate")
    return first_match(
        (((growth >= g) & (unemployment <= u), pts) for g, u, pts in rules.economy_bands), rules.economy_other
    )


def competition_score(rules: MarketRules = MARKET_RULES) -> Column:
    """Points for headroom against competitors: more for fewer of our customers."""
    customers = F.coalesce(F.col("our_customers"), F.lit(0))
    penetration = F.col("estimated_market_penetration").cast("decimal(20,0)")
    cases = [(customers == 0, rules.competition_empty)]
    cases += [(customers < penetration * F.lit(share), pts) for share, pts in rules.competition_bands]
    return first_match(cases, rules.competition_other)


def risk_score(rules: MarketRules = MARKET_RULES) -> Column:
    """Points for a low default rate; a NULL rate reads as 8."""
    rate = F.coalesce(F.col("our_default_rate"), F.lit(rules.risk_null_rate))
    return first_match(((rate <= high, pts) for high, pts in rules.risk_bands), rules.risk_other)


def _attractiveness_column(rules: MarketRules) -> Column:
    score = size_score(rules) + economy_score(rules) + competition_score(rules) + risk_score(rules)
    return score.cast("int")


def _investment_column(rules: MarketRules) -> Column:
    tier, empty = F.col("tier_classification"), F.col("our_customers") == 0
    cases = [(tier == t, F.when(empty, F.lit(new)).otherwise(F.lit(existing))) for t, new, existing in rules.investment]
    new, existing = rules.investment_other
    return first_match(cases, F.when(empty, F.lit(new)).otherwise(F.lit(existing))).cast("bigint")


def _npv_column(rules: MarketRules) -> Column:
    growth = F.coalesce(F.col("gdp_growth_rate"), F.lit(rules.default_growth))
    value = (
        F.col("addressable_market_size").cast("double")
        * F.col("estimated_avg_loan_demand").cast("double")
        * F.lit(rules.revenue_margin)
        * F.pow(F.lit(1.0) + growth / F.lit(100.0), F.lit(float(rules.years)))
        / F.lit(rules.discount_divisor)
    )
    return F.round(value, 0).cast("bigint")


def _share_column() -> Column:
    customers, penetration = F.col("our_customers"), F.col("estimated_market_penetration")
    return F.when(
        (penetration > 0) & (customers > 0),
        F.round(F.lit(100.0) * customers.cast("double") / penetration.cast("double"), 2),
    ).otherwise(F.lit(0.0))


def _npv_ratio() -> Column:
    return F.try_divide(F.col("five_year_npv").cast("double"), F.col("estimated_investment_required").cast("double"))


def _roi_column() -> Column:
    return F.when(F.col("estimated_investment_required") > 0, F.round(_npv_ratio(), 2)).otherwise(F.lit(0.0))


def _priority_column(rules: MarketRules) -> Column:
    score, ratio = F.col("market_attractiveness_score"), _npv_ratio()
    return first_match(
        (((score >= s) & (ratio >= r), label) for s, r, label in rules.priority_gates), rules.priority_other
    )


def market_attractiveness(df: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Sum of the size, economy, competition and risk points, 32 to 100."""
    return df.withColumn("market_attractiveness_score", _attractiveness_column(rules))


def investment_required(df: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Entry investment by tier, lower where we already have customers."""
    return df.withColumn("estimated_investment_required", _investment_column(rules))


def five_year_npv(df: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Size × demand × margin × (1 + g/100)^5 ÷ 1.61, to a whole number; NULL growth reads as 6.

    One discounted amount, not a sum of yearly flows.
    """
    return df.withColumn("five_year_npv", _npv_column(rules))


def market_share(df: DataFrame) -> DataFrame:
    """Our customers as a percentage of competitor penetration, 2 places; 0 without both."""
    return df.withColumn("current_market_share_percent", _share_column())


def roi_multiple(df: DataFrame) -> DataFrame:
    """NPV ÷ investment to 2 places, 0 without investment."""
    return df.withColumn("roi_multiple", _roi_column())


def expansion_priority(df: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Tier label from the score and the unrounded NPV ÷ investment ratio."""
    return df.withColumn("expansion_priority", _priority_column(rules))


def _presence_label(labels: tuple[str, str, str, str]) -> Column:
    tier = F.col("tier_classification")
    return first_match(
        [(F.col("our_customers") > 0, labels[0]), (tier == "Tier1", labels[1]), (tier == "Tier2", labels[2])],
        labels[3],
    )


def implementation_complexity(df: DataFrame) -> DataFrame:
    """Set-up effort: low where we are present, else by city tier."""
    return df.withColumn("implementation_complexity", _presence_label(COMPLEXITY))


def implementation_timeline(df: DataFrame) -> DataFrame:
    """Launch quarter: immediate where we are present, else by city tier."""
    return df.withColumn("implementation_timeline", _presence_label(TIMELINE))


PRIORITIZED_COLUMNS = MARKET_GRAIN + [
    "our_customers",
    "market_attractiveness_score",
    "estimated_investment_required",
    "five_year_npv",
    "current_market_share_percent",
    "roi_multiple",
    "expansion_priority",
]


def score_markets(penetration: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """All scoring and valuation columns over market rows, keeping every input column."""
    scored = penetration.withColumns(
        {
            "market_attractiveness_score": _attractiveness_column(rules),
            "estimated_investment_required": _investment_column(rules),
            "five_year_npv": _npv_column(rules),
            "current_market_share_percent": _share_column(),
        }
    )
    return scored.withColumns({"roi_multiple": _roi_column(), "expansion_priority": _priority_column(rules)})


def prioritize_markets(penetration: DataFrame, rules: MarketRules = MARKET_RULES) -> DataFrame:
    """Score, value and prioritise each market row of ``market_penetration``."""
    return score_markets(penetration, rules).select(*PRIORITIZED_COLUMNS)


# ---------------------------------------------------------------- board roll-up


def funding_recommendation(rollup: DataFrame) -> DataFrame:
    """Share of the funding round per tier label prefix; tier 4 gets none."""
    label = F.col("expansion_priority")
    advice = first_match(((label.startswith(prefix), text) for prefix, text in FUNDING), NO_FUNDING)
    return rollup.withColumn("funding_recommendation", advice)


def tier_rollup(prioritized: DataFrame) -> DataFrame:
    """Per tier: market rows, investment, revenue potential, mean ROI, truncated mean score and entry order.

    The entry order lists ``City (State)`` by descending score, ties by city
    then state; a city on several rows appears several times.
    """
    item = F.concat(F.col("city"), F.lit(" ("), F.col("state"), F.lit(")"))
    return (
        prioritized.withColumn("_item", item)
        .groupBy("expansion_priority")
        .agg(
            F.count(F.lit(1)).alias("markets_in_tier"),
            F.sum("estimated_investment_required").cast("bigint").alias("total_investment_needed"),
            F.sum("five_year_npv").cast("bigint").alias("total_revenue_potential"),
            F.avg("roi_multiple").alias("avg_roi_multiple"),
            F.expr("CAST(sum(market_attractiveness_score) div count(market_attractiveness_score) AS INT)").alias(
                "avg_attractiveness_score"
            ),
            F.expr(
                "listagg(_item, ', ') WITHIN GROUP (ORDER BY market_attractiveness_score DESC, city ASC, state ASC)"
            ).alias("recommended_entry_sequence"),
        )
    )


def tiers_by_roi(rollup: DataFrame) -> DataFrame:
    """Tiers by mean ROI, highest first, ties by tier label."""
    return rollup.orderBy(F.desc("avg_roi_multiple"), F.asc("expansion_priority"))


BOARD_COLUMNS = [
    "expansion_priority",
    "markets_in_tier",
    "total_investment_needed",
    "total_revenue_potential",
    "avg_roi_multiple",
    "avg_attractiveness_score",
    "funding_recommendation",
    "recommended_entry_sequence",
]


def board_report(
    markets: DataFrame,
    customers: DataFrame,
    loans: DataFrame,
    indicators: DataFrame,
    rules: MarketRules = MARKET_RULES,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """The board's expansion plan: at most four tier rows, best mean ROI first; ``aliases`` as in ``market_penetration``."""
    prioritized = prioritize_markets(market_penetration(markets, customers, loans, indicators, rules, aliases=aliases), rules)
    rollup = tier_rollup(viable_markets(prioritized, rules)).transform(funding_recommendation)
    return tiers_by_roi(rollup.select(*BOARD_COLUMNS))


# ---------------------------------------------------------------- briefs and single-year scores


BRIEF_COLUMNS = MARKET_GRAIN + [
    "implementation_complexity",
    "implementation_timeline",
    "investment_crore",
    "npv_crore",
    "brief",
]

CRORE = 10_000_000.0


def market_briefs(prioritized: DataFrame) -> DataFrame:
    """One line of text per scored market for the investment memo."""
    df = (
        prioritized.transform(implementation_complexity)
        .transform(implementation_timeline)
        .withColumns(
            {
                "investment_crore": F.col("estimated_investment_required") / F.lit(CRORE),
                "npv_crore": F.col("five_year_npv") / F.lit(CRORE),
            }
        )
    )
    brief = F.format_string(
        "%s, %s (%s): invest Rs %.2f Cr for NPV Rs %.2f Cr, ROI %.2fx; %s; timeline %s; complexity %s",
        F.col("city"),
        F.col("state"),
        F.coalesce(F.col("tier_classification"), F.lit("untiered")),
        F.col("investment_crore"),
        F.col("npv_crore"),
        F.col("roi_multiple"),
        F.col("expansion_priority"),
        F.col("implementation_timeline"),
        F.col("implementation_complexity"),
    )
    return df.withColumn("brief", brief).select(*BRIEF_COLUMNS)


YEAR_SCORE_COLUMNS = [
    "state",
    "city",
    "tier_classification",
    "gdp_growth_rate",
    "our_customers",
    "our_loans",
    "our_default_rate",
    "market_attractiveness_score",
    "five_year_npv",
    "roi_multiple",
    "expansion_priority",
]


def _scored_for_year(
    markets: DataFrame, customers: DataFrame, loans: DataFrame, indicators: DataFrame, year: int,
    rules: MarketRules, status_col: str = "current_loan_status", placed: DataFrame | None = None,
) -> DataFrame:
    """Every eligible market row scored with the indicators of one year.

    Presence does not depend on the year, so it is aggregated per market row
    and the year's indicators (a lookup) are joined afterwards by state. Of
    several for one state, those with the lowest known growth count.
    """
    eligible = eligible_markets(markets, rules)
    presence = market_presence(eligible, customers, loans, None, status_col, placed)
    # Every market row gives one row, a repeated one as many as it has.
    same = reduce(and_, (presence[c].eqNullSafe(F.col(f"_each_{c}")) for c in MARKET_COLUMNS))
    each = eligible.select(*(F.col(c).alias(f"_each_{c}") for c in MARKET_COLUMNS))
    present = F.broadcast(each).join(presence, same).select(*presence.columns)
    year_ind = (
        indicators.where(F.col("year") == year)
        .groupBy(F.col("state").alias("_ind_state"))
        .agg(F.min(F.struct(F.col("gdp_growth_rate").isNull().alias("_unknown"), *INDICATOR_VALUES)).alias("_values"))
        .select("_ind_state", "_values.*")
    )
    with_ind = present.join(F.broadcast(year_ind), F.col("state") == F.col("_ind_state"), "left").drop("_ind_state", "_unknown")
    return score_markets(size_markets(with_ind, rules), rules)


def market_scores_for_year(
    markets: DataFrame,
    customers: DataFrame,
    loans: DataFrame,
    indicators: DataFrame,
    year: int = 2024,
    rules: MarketRules = MARKET_RULES,
    status_col: str = "current_loan_status",
) -> DataFrame:
    """Score each eligible market once against the indicators of one chosen year."""
    return _scored_for_year(markets, customers, loans, indicators, year, rules, status_col).select(*YEAR_SCORE_COLUMNS)


def funding_allocation(
    markets: DataFrame,
    customers: DataFrame,
    loans: DataFrame,
    indicators: DataFrame,
    year: int = 2024,
    budget: float = EXPANSION_BUDGET,
    rules: MarketRules = MARKET_RULES,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Each viable market's share of the expansion budget and its place in its tier's entry order.

    Customers are placed by ``assign_markets``. A tier's part of the budget is divided in proportion to
    the investment its markets need; that of a tier without markets stays unspent. Of several
    rows for one city the most cautious counts: the lowest score, then the largest
    investment, then the lowest value. At most one row per market is left by then.
    """
    scored = _scored_for_year(markets, customers, loans, indicators, year, rules, placed=assign_markets(customers, markets, aliases))
    caution = F.struct("market_attractiveness_score", -F.col("estimated_investment_required"), "five_year_npv")
    kept = ["expansion_priority", "our_customers", "market_attractiveness_score", "estimated_investment_required"]
    chosen = viable_markets(scored.groupBy("state", "city").agg(F.min_by(F.struct(*kept), caution).alias("_m")).select("state", "city", "_m.*"), rules)
    tier = Window.partitionBy("expansion_priority")
    part = first_match([(F.col("expansion_priority") == label, F.lit(share)) for label, share in BUDGET_SHARES], F.lit(0.0))
    need = F.col("estimated_investment_required")
    order = tier.orderBy(F.desc("market_attractiveness_score"), "city", "state")
    return chosen.select(
        "state", "city", "expansion_priority", F.row_number().over(order).alias("entry_order"), *kept[1:],
        (F.lit(float(budget)) * part * need / F.sum(need).over(tier)).alias("allocated_amount"),
    )


# ---------------------------------------------------------------- coverage gaps


def unmatched_customer_cities(customers: DataFrame, markets: DataFrame) -> DataFrame:
    """Customer city spellings that equal no market city exactly, with their likely market.

    Customers are counted per spelling with a partial aggregate, so the result
    is one row per distinct spelling before it meets the (broadcast) lookup.
    """
    per_city = (
        _customer_cities(customers).groupBy("current_city").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )
    market_cities = markets.select("city").distinct()
    unmatched = per_city.join(
        F.broadcast(market_cities), F.col("current_city") == F.col("city"), "left_anti"
    )
    loose = markets.select(loose_text("city").alias("_loose"), "city").groupBy("_loose").agg(
        F.min("city").alias("near_match")
    )
    return (
        unmatched.withColumn("_loose", loose_text("current_city"))
        .join(F.broadcast(loose), "_loose", "left")
        .select("current_city", "customers", "near_match")
    )


def assign_markets(customers: DataFrame, markets: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES) -> DataFrame:
    """The market of each customer, found by city without regard to case and outer white space, else by alias.

    Of several markets with the city's name, the one in the customer's state is
    taken, else the first by state and name. The markets lookup is reduced to one
    row per city name and broadcast.
    """
    tiers = markets.groupBy("state", "city").agg(F.coalesce(F.min("tier_classification"), F.lit("Tier3")).alias("tier"))
    named = tiers.groupBy(loose_text("city").alias("name")).agg(F.sort_array(F.collect_list(F.struct("state", "city", "tier"))).alias("found"))
    own, other = (F.broadcast(named.select(F.col("name").alias(f"{k}_name"), F.col("found").alias(f"{k}_found"))) for k in ("own", "alias"))
    people = once_per_key(customers.select("customer_id", "current_city", "current_state"), "customer_id", by="customer_id")
    name = loose_text("current_city")
    known_as = first_match([(name == loose_text(F.lit(a)), loose_text(F.lit(b))) for a, b in aliases.items()], F.lit(None).cast("string"))
    people = people.withColumns({"own_name": name, "alias_name": known_as}).join(own, "own_name", "left").join(other, "alias_name", "left")
    candidates = F.coalesce("own_found", "alias_found")
    at_home = F.filter(candidates, lambda m: m["state"] == F.col("current_state"))
    placed = people.withColumn("market", F.coalesce(F.get(at_home, 0), F.get(candidates, 0)))
    return placed.select(
        "customer_id",
        F.col("market.city").alias("market_city"),
        F.coalesce("market.state", F.lit("Various")).alias("state"),
        F.coalesce("market.tier", F.lit("Tier3")).alias("tier"),
        F.when(F.col("market").isNull(), "none")
        .when(F.col("own_found").isNull(), "alias")
        .when(F.col("current_city") == F.col("market.city"), "exact")
        .otherwise("cleaned")
        .alias("match_type"),
    )
