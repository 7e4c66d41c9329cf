"""Known answers and boundaries of the business rules, on rows built here."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from lendspark.functions.draws import keyed_uniform
from lendspark.functions.numeric import annuity_payment
from lendspark.operators import market, servicing
from lendspark.schemas import CUSTOMERS, INDICATORS, LOANS, MARKETS, PAYMENTS


def test_keyed_draw_is_the_md5_rule(spark):
    rows = spark.range(0, 50).select("id", keyed_uniform(F.col("id"), "approve", 42).alias("u")).collect()
    for r in rows:
        h = int(hashlib.md5(f"42:approve:{r.id}".encode()).hexdigest()[:8], 16)
        assert r.u == (h + 0.5) / 2**32


def test_keyed_draw_ignores_partitioning(spark):
    one = spark.range(0, 500, numPartitions=1).select("id", keyed_uniform(F.col("id"), "t").alias("u"))
    many = spark.range(0, 500, numPartitions=13).select("id", keyed_uniform(F.col("id"), "t").alias("u"))
    assert one.exceptAll(many).count() == 0


def test_annuity_known_answers(spark):
    df = spark.createDataFrame(
        [(50000.0, 0.007218, 84, 795.89), (50000.0, 0.011542, 48, 1362.57), (1200.0, 0.0, 12, 100.0)],
        "p double, r double, n int, expected double",
    )
    for row in df.select(F.round(annuity_payment(F.col("p"), F.col("r"), F.col("n")), 2).alias("emi"), "expected").collect():
        assert row.emi == row.expected


def test_late_penalty_known_answer(spark):
    payments = spark.createDataFrame(
        [(1, 7, dt.date(2025, 1, 21), dt.date(2024, 12, 27), Decimal("10.00"), 1, "UPI", "Successful", None, None)],
        PAYMENTS,
    )
    row = servicing.late_penalty(payments).first()
    assert (row.days_early_late, row.penalty_amount) == (25, Decimal("2500.00"))


def test_market_scoring_known_answers(spark):
    markets = spark.createDataFrame(
        [
            ("Norland", "Alpha", "Tier1", 1, 90000, 800000, 5.3),
            ("Southmark", "Beta", "Tier1", 1, 88000, 790000, 5.6),
            ("Eastvale", "Gamma", "Tier3", 1, 42000, 400000, 7.4),
        ],
        MARKETS,
    )
    indicators = spark.createDataFrame(
        [("Norland", 2025, 8.3, 5.0, 90.0, 4.0), ("Southmark", 2025, 7.0, 5.0, 90.0, 4.0)], INDICATORS
    )
    customers = spark.createDataFrame(
        [(c, None, None, None, None, None, None, None, None, city, None, None, "good", dt.date(2024, 1, 1), None, None,
          700) for c, city in [(1, "Alpha"), (2, "Beta")]],
        CUSTOMERS,
    )
    loans = spark.createDataFrame(
        [(10 + c, None, c, None, Decimal("9"), dt.date(2025, 1, 1), 1, None, 24, "Approved", Decimal("100000.00"),
          None, dt.date(2025, 2, 1), "Active") for c in (1, 2)],
        LOANS,
    )
    scored = {
        r.city: r
        for r in market.prioritize_markets(market.market_penetration(markets, customers, loans, indicators)).collect()
    }
    alpha, beta, gamma = scored["Alpha"], scored["Beta"], scored["Gamma"]
    assert (alpha.market_attractiveness_score, alpha.estimated_investment_required, alpha.five_year_npv,
            alpha.roi_multiple) == (82, 3000000, 1678995160, 559.67)
    assert alpha.expansion_priority.startswith("TIER 1")
    assert (beta.market_attractiveness_score, beta.five_year_npv, beta.roi_multiple) == (82, 1526171421, 508.72)
    assert (gamma.market_attractiveness_score, gamma.estimated_investment_required, gamma.five_year_npv,
            gamma.roi_multiple) == (66, 2000000, 351895143, 175.95)
    assert gamma.expansion_priority.startswith("TIER 3")
    board = market.board_report(markets, customers, loans, indicators).collect()
    tier1 = [r for r in board if r.expansion_priority.startswith("TIER 1")][0]
    assert tier1.total_revenue_potential == 3205166581
    assert abs(tier1.avg_roi_multiple - 534.195) < 1e-9
    assert tier1.recommended_entry_sequence == "Alpha (Norland), Beta (Southmark)"
    assert [r.expansion_priority[:6] for r in board] == ["TIER 1", "TIER 3"]


def test_ledger_laws(spark):
    loans = spark.createDataFrame(
        [(1, None, 1, None, Decimal("12"), None, 1, None, 12, "Approved", Decimal("1000.00"), None,
          dt.date(2024, 1, 1), "Active")],
        LOANS,
    )
    # Made-up instalments: two arrive out of order, one fails, and a large one pays the loan off.
    payments = spark.createDataFrame(
        [
            (3, 1, dt.date(2024, 3, 1), None, Decimal("300.00"), 2, "UPI", "Successful", None, None),
            (1, 1, dt.date(2024, 2, 1), None, Decimal("300.00"), 1, "UPI", "Successful", None, None),
            (2, 1, dt.date(2024, 2, 2), None, Decimal("0.00"), 1, "UPI", "Failed", None, None),
            (4, 1, dt.date(2024, 4, 1), None, Decimal("900.00"), 3, "UPI", "Successful", None, None),
            (5, 1, dt.date(2024, 5, 1), None, Decimal("300.00"), 4, "UPI", "Successful", None, None),
        ],
        PAYMENTS,
    )
    rows = servicing.amortization_ledger(loans, payments).orderBy("payment_sequence_number", "payment_date").collect()
    assert [r.payment_id for r in rows] == [1, 2, 3, 4]
    assert rows[0].interest_amount == 10.0 and rows[0].principal_amount == 290.0
    assert rows[1].interest_amount == 0.0 and rows[1].total_outstanding_principal == 710.0
    assert rows[3].total_outstanding_principal == 0.0
    assert abs(1000 - sum(r.principal_amount for r in rows) - rows[-1].total_outstanding_principal) < 0.02
    balance = servicing.loan_balances(loans, payments).first()
    assert balance.paid_off and balance.applied_payments == 3 and balance.outstanding_principal == 0.0
