"""Every score band, label and threshold of the market family, below, at and above its limit; aliases and repeated rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendspark.operators import market
from lendspark.schemas import CUSTOMERS, INDICATORS, LOANS, MARKETS


def values(spark, schema, rows, column):
    """The column's value for each made-up row, in order."""
    frame = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], f"k int, {schema}")
    frame = column(frame) if callable(column) and not hasattr(column, "alias") else frame.withColumn("found", column)
    return [r[-1] for r in frame.orderBy("k").collect()]


def test_score_bands(spark):
    sizes = [(n,) for n in (None, 4999, 5000, 9999, 10000, 19999, 20000, 49999, 50000)]
    assert values(spark, "addressable_market_size bigint", sizes, market.size_score()) == [8, 8, 16, 16, 24, 24, 32, 32, 40]
    economy = [(8.0, 5.0), (8.0, 5.1), (7.9, 5.0), (6.0, 8.0), (6.0, 8.1), (5.9, 8.0), (4.0, 12.0), (4.0, 12.1), (3.9, 1.0), (None, 1.0), (9.0, None)]
    found = values(spark, "gdp_growth_rate double, unemployment_rate double", economy, market.economy_score())
    assert found == [30, 24, 24, 24, 18, 18, 18, 12, 12, 12, 12]
    rates = [(r,) for r in (0.0, 6.0, 6.01, 10.0, 10.01, 15.0, 15.01, None)]
    assert values(spark, "our_default_rate double", rates, market.risk_score()) == [10, 10, 8, 8, 6, 6, 4, 8]
    rivals = [(0, 1000), (None, 1000), (49, 1000), (50, 1000), (149, 1000), (150, 1000), (1, 0)]
    found = values(spark, "our_customers bigint, estimated_market_penetration bigint", rivals, market.competition_score())
    assert found == [20, 20, 16, 12, 12, 8, 8]


def test_sizes_round_half_up(spark):
    rows = [("Tier1", 5010, 100001), ("Tier2", 5010, 100002), (None, 5010, None), ("Tier3", 90, 1)]
    frame = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, tier_classification string, higher_education_enrollment int, average_household_income int")
    found = [tuple(r[-3:]) for r in market.size_markets(frame).orderBy("k").collect()]
    # 5010 x 0.35 = 1753.5; x 0.45 = 789.075, x 0.25 = 438.375, x 0.10 = 175.35.
    assert found == [(1754, 60001, 789), (1754, 60001, 438), (1754, None, 175), (32, 1, 3)]


def test_investment_share_and_priority(spark):
    tiers = [("Tier1", 0), ("Tier1", 1), ("Tier2", 0), ("Tier2", 1), ("Tier3", 0), (None, 1)]
    frame = spark.createDataFrame([(k, *r) for k, r in enumerate(tiers)], "k int, tier_classification string, our_customers bigint")
    rows = frame.transform(market.investment_required).transform(market.implementation_complexity).transform(market.implementation_timeline).orderBy("k").collect()
    assert [r.estimated_investment_required for r in rows] == [8_000_000, 3_000_000, 5_000_000, 2_000_000, 2_000_000, 1_000_000]
    here, first, second, other = "LOW: Build on existing presence", "HIGH: Complex regulatory setup", "MEDIUM: Standard setup process", "LOW: Quick deployment possible"
    assert [r.implementation_complexity for r in rows] == [first, here, second, here, other, here]
    here, first, second, other = "Q1: Immediate scale-up", "Q2-Q3: Extended setup", "Q1-Q2: Standard timeline", "Q1: Rapid deployment"
    assert [r.implementation_timeline for r in rows] == [first, here, second, here, other, here]

    shares = [(0, 100), (3, 0), (1, 3), (200, 100)]
    assert values(spark, "our_customers bigint, estimated_market_penetration bigint", shares, market.market_share) == [0.0, 0.0, 33.33, 200.0]

    # Score and value per rupee invested decide together; a high score with a low value falls further.
    gates = [(80, 50), (79, 50), (80, 49), (70, 30), (69, 30), (70, 29), (60, 20), (59, 99), (60, 19), (99, None)]
    frame = spark.createDataFrame([(k, s, v, 10) for k, (s, v) in enumerate(gates)], "k int, market_attractiveness_score int, five_year_npv bigint, estimated_investment_required bigint")
    rows = frame.transform(market.expansion_priority).transform(market.roi_multiple).withColumn("expansion_priority", F.substring("expansion_priority", 6, 1)).orderBy("k").collect()
    assert "".join(r.expansion_priority for r in rows) == "1222333444" and rows[0].roi_multiple == 5.0


def test_funding_advice(spark):
    labels = [(f"TIER {k}: anything",) for k in range(1, 5)]
    found = values(spark, "expansion_priority string", labels, market.funding_recommendation)
    assert [next((p for p in ("60%", "30%", "10%") if p in f), "none") for f in found] == ["60%", "30%", "10%", "none"]


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def books(spark):
    """Two markets, one of which customers call by another name; made up for the tests."""
    market_rows = [
        dict(state="North", city="New Corvale", tier_classification="Tier1", population_18_35=9, higher_education_enrollment=90000, average_household_income=800000, unemployment_rate=5.0),
        dict(state="South", city="Beta", tier_classification="Tier2", population_18_35=9, higher_education_enrollment=40000, average_household_income=500000, unemployment_rate=6.0),
    ]
    indicators = [dict(state=s, year=y, gdp_growth_rate=g, inflation_rate=1.0) for s in ("North", "South") for y, g in ((2023, 6.0), (2024, 8.0))]
    homes = {1: " corvale", 2: "New Corvale", 3: "Beta", 4: "beta ", 5: "Nowhere", 6: "Beta"}
    people = [dict(customer_id=k, current_city=c, current_state="South") for k, c in homes.items()]
    loans = [
        dict(loan_id=k, customer_id=c, loan_amount=Decimal(100 * k), application_date=dt.date(2024, 1, 1), disbursement_date=dt.date(2024, 1, 1 + d), current_loan_status=s)
        for k, c, d, s in ((1, 1, 4, "Active"), (2, 2, 5, "Defaulted"), (3, 3, 20, "Active"), (4, 3, 21, "Defaulted"), (5, 4, 1, "Closed"))
    ]
    return [table(spark, s, r) for s, r in ((MARKETS, market_rows), (CUSTOMERS, people), (LOANS, loans), (INDICATORS, indicators))]


def test_presence(spark, books):
    rows = {r.city: r for r in market.market_presence(*books[:3]).collect()}
    beta = rows["Beta"]
    # Customer 6 has no loan and counts as one of three rows; 41 days over two loans are 20 whole days.
    assert (beta.our_customers, beta.our_loans, beta.our_portfolio_value, beta.our_avg_loan_size) == (2, 2, Decimal(700), 350.0)
    assert (beta.our_default_rate, beta.our_avg_processing_time) == (33.33, 20)
    assert rows["New Corvale"].our_customers == 1


def test_repeated_lookup_rows_change_nothing(spark, books):
    markets, customers, loans, indicators = books
    once = market.market_penetration(markets, customers, loans, indicators)
    twice = market.market_penetration(markets.unionAll(markets), customers, loans.unionAll(loans), indicators.unionAll(indicators))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect())) and once.count() == 3


def test_aliases_fill_a_market(spark, books):
    def customers(aliases):
        found = defaultdict(int)
        for r in market.market_penetration(*books, aliases=aliases).collect():
            found[r.city] += r.our_customers
        return dict(found)

    assert customers(None) == {"New Corvale": 1, "Beta": 2} and customers({}) == {"New Corvale": 1, "Beta": 3}
    assert customers({"CORVALE ": "new corvale"}) == {"New Corvale": 2, "Beta": 3}
    assert market.board_report(*books, aliases={"Corvale": "New Corvale"}).count() >= 1


def test_funding_is_shared_by_need(spark, books):
    rows = market.funding_allocation(*books, budget=1000).collect()
    found = {r.city: r for r in rows}
    assert found["New Corvale"].our_customers == 2 and found["Beta"].our_customers == 3
    shares = {"1": 600, "2": 300, "3": 100, "4": 0}
    by_tier = defaultdict(list)
    for r in rows:
        by_tier[r.expansion_priority[5]].append(r)
    for tier, group in by_tier.items():
        need = sum(r.estimated_investment_required for r in group)
        assert all(r.allocated_amount == pytest.approx(shares[tier] * r.estimated_investment_required / need) for r in group)
        ranked = sorted(group, key=lambda r: (-r.market_attractiveness_score, r.city, r.state))
        assert [r.entry_order for r in ranked] == list(range(1, len(group) + 1))
    markets, customers, loans, indicators = books
    # A second, weaker row for a city decides its score.
    weaker = markets.where("city = 'Beta'").withColumn("higher_education_enrollment", F.lit(6000))
    again = {r.city: r for r in market.funding_allocation(markets.unionAll(weaker).unionAll(markets), customers, loans, indicators, budget=1000).collect()}
    assert "Beta" not in again or again["Beta"].market_attractiveness_score < found["Beta"].market_attractiveness_score
