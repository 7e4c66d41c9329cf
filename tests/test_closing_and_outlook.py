"""Closing, ageing, returns and forecasts against loops in plain Python and hand-worked rows."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendspark.operators import closing, market, portfolio, quality
from lendspark.plans import outlook as jobs
from lendspark.plans import servicing, underwriting
from lendspark.schemas import CUSTOMERS, INSTITUTIONS, LOANS, MARKETS, PAYMENTS, REVERSALS
from lendspark.sources.tables import read_table

AS_OF = dt.date(2024, 6, 30)


def rows_of(spark, schema, *rows):
    """Rows with the given fields; all others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _month_end(day):
    return (day.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)


def test_roll_rates_equal_a_walk_through_each_loan(spark, folder):
    terms = {r.loan_id: r for r in underwriting.emi_recalculation(spark, folder).collect()}
    loans = {r.loan_id: r for r in read_table(spark, folder, "loans").collect()}
    paid, last = defaultdict(list), {}
    for p in {r.payment_id: r for r in read_table(spark, folder, "payments").collect()}.values():
        if p.payment_status in ("Successful", "Reversed"):
            paid[p.loan_id].append((p.payment_date, p.payment_amount))
        if p.payment_status == "Successful":
            last[p.loan_id] = max(last.get(p.loan_id, p.payment_date), p.payment_date)
    moves = Counter()
    for key, loan in loans.items():
        term = terms.get(key)
        if not term or not term.loan_term_months or not term.recorded_emi or term.recorded_emi <= 0:
            continue
        if not loan.disbursement_date or loan.current_loan_status not in ("Active", "Closed", "Defaulted"):
            continue
        end, before = _month_end(loan.disbursement_date), None
        while end <= AS_OF:
            total = sum((a for day, a in paid[key] if day <= end), Decimal(0))
            covered = max(0, int(total // term.recorded_emi))
            days = (end - loan.disbursement_date).days - 30 * (covered + 1)
            if covered >= term.loan_term_months or (loan.current_loan_status == "Closed" and key in last and end >= last[key]):
                bucket = "Paid off"
            else:
                labels = ((30, "0-30 DPD"), (60, "31-60 DPD"), (90, "61-90 DPD"), (180, "91-180 DPD"))
                bucket = next((label for high, label in labels if days <= high), "180+ DPD")
            if before:
                moves[end, before, bucket] += 1
            before, end = bucket, _month_end(end + dt.timedelta(1))
    found = jobs.roll_rate_matrix(spark, folder).collect()
    assert {(r.month_end, r.from_bucket, r.to_bucket): r.loans for r in found} == dict(moves)
    started = Counter()
    for (end, before, _), n in moves.items():
        started[end, before] += n
    assert all(r.roll_rate == pytest.approx(r.loans / started[r.month_end, r.from_bucket]) for r in found)


def test_forecast_equals_a_walk_through_the_instalments(spark, folder):
    terms = {r.loan_id: r for r in underwriting.emi_recalculation(spark, folder).collect()}
    loans = {r.loan_id: r for r in read_table(spark, folder, "loans").collect()}
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for owed in servicing.loan_balances(spark, folder).collect():
        loan, balance, month = loans[owed.loan_id], owed.outstanding_principal, None
        if balance <= 100 or loan.current_loan_status != "Active" or not loan.disbursement_date or not loan.course_duration_months:
            continue
        for k in range(1, terms[owed.loan_id].loan_term_months + 1):
            due = loan.disbursement_date + dt.timedelta(30 * k)
            if due <= AS_OF or balance <= 100:
                continue
            interest = balance * float(loan.base_interest_rate) / 1200
            principal = min(terms[owed.loan_id].rule_emi - interest, balance)
            balance, month = balance - principal, due.replace(day=1)
            for i, value in enumerate((1, interest, principal)):
                expected[month][i] += value
        if month:
            expected[month][3] += balance
    found = {r.month: list(r)[1:] for r in jobs.cash_flow_forecast(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[m] == pytest.approx(expected[m], abs=0.01) for m in expected)


def test_months_close_on_what_the_book_owes(spark, folder):
    months = jobs.month_end_close(spark, folder).orderBy("month").collect()
    assert months[-1].month == dt.date(2024, 6, 1)
    assert months[0].opening_principal == 0
    assert all(b.opening_principal == a.closing_principal for a, b in zip(months, months[1:]))
    book = closing.closing_book(read_table(spark, folder, "loans"))
    lent = book.select("loan_id", "loan_amount").distinct().agg(F.sum("loan_amount")).first()[0]
    assert sum(m.disbursed for m in months) == lent
    assert months[-1].closing_principal == pytest.approx(float(lent) - sum(m.principal_repaid for m in months), abs=0.01)


def test_stress_years_cover_the_same_loans_and_returns_add_up(spark, folder):
    stress = jobs.default_stress_test(spark, folder).collect()
    per_year = Counter()
    for r in stress:
        per_year[r.scenario_year] += r.loans
    assert len(per_year) == 6 and len(set(per_year.values())) == 1
    owed = servicing.loan_balances(spark, folder).join(read_table(spark, folder, "loans").where("disbursement_date is not null").select("loan_id").distinct(), "loan_id")
    total = owed.agg(F.sum("outstanding_principal")).first()[0]
    returns = jobs.portfolio_returns(spark, folder).collect()
    assert sum(r.principal_lost + r.principal_outstanding for r in returns) == pytest.approx(total)


def test_simulated_payments_repeat_and_follow_the_schedule(spark, folder):
    found = jobs.simulated_repayments(spark, folder)
    rows = found.collect()
    assert rows and sorted(rows) == sorted(jobs.simulated_repayments(spark, folder).repartition(5).collect())
    assert found.join(servicing.installment_schedule(spark, folder), ["loan_id", "payment_sequence_number", "due_date"], "left_anti").isEmpty()
    for r in rows:
        assert (r.payment_date - r.due_date).days == r.days_late >= 0 and r.penalty_amount == 100 * r.days_late
        assert (r.payment_status == "Failed") == (r.payment_amount == 0)


def test_reversals_are_matched_only_to_what_they_cancel(spark):
    def payment(key, loan, day, amount, status):
        return {"payment_id": key, "loan_id": loan, "payment_date": dt.date(2024, 1, day), "payment_amount": Decimal(amount), "payment_status": status}

    feed = [
        payment(1, 7, 1, "50.00", "Successful"), payment(2, 7, 4, "-50.00", "Reversed"), payment(2, 7, 4, "-50.00", "Reversed"),
        payment(3, 7, 5, "-50.00", "Reversed"), payment(4, 7, 6, "-50.00", "Reversed"), payment(5, 8, 7, "-50.00", "Reversed"),
    ]
    notices = [{"reversal_payment_id": a, "original_payment_id": b} for a, b in ((2, 1), (2, 1), (3, None), (4, 99), (5, 1), (1, 2))]
    found = closing.payment_reversals(rows_of(spark, PAYMENTS, *feed), rows_of(spark, REVERSALS, *notices)).orderBy("payment_id").collect()
    assert [(r.payment_id, r.match_status, r.days_to_reversal) for r in found] == [
        (2, "matched", 3), (3, "no original named", None), (4, "original not found", None), (5, "original differs", None),
    ]
    assert [r.loan_net_collected for r in found] == [Decimal("-100.00")] * 3 + [Decimal("-50.00")]


def test_customers_reach_their_market_by_spelling_state_and_alias(spark):
    places = (("B", "Lindor", None), ("A", "Lindor", "Tier2"), ("A", "Lindor", "Tier1"), ("C", "New Corvale", None))
    markets = rows_of(spark, MARKETS, *({"state": s, "city": c, "tier_classification": t} for s, c, t in places))
    people = ((1, "Lindor", "B"), (2, " lindor ", "X"), (3, "CORVALE", "C"), (4, None, None), (5, "Elsewhere", "A"), (5, "Elsewhere", "A"))
    customers = rows_of(spark, CUSTOMERS, *({"customer_id": k, "current_city": c, "current_state": s} for k, c, s in people))
    assert [tuple(r) for r in market.assign_markets(customers, markets).orderBy("customer_id").collect()] == [
        (1, "Lindor", "B", "Tier3", "exact"),
        (2, "Lindor", "A", "Tier1", "cleaned"),
        (3, "New Corvale", "C", "Tier3", "alias"),
        (4, None, "Various", "Tier3", "none"),
        (5, None, "Various", "Tier3", "none"),
    ]


def test_concentration_names_the_largest_school_of_each_level(spark):
    sizes = ((1, 10, 60), (1, 10, 60), (2, 11, 60), (3, 12, 30), (4, 99, 50))
    loans = rows_of(spark, LOANS, *({"loan_id": k, "institution_id": s, "loan_amount": Decimal(a), "loan_status": "Approved"} for k, s, a in sizes))
    schools = rows_of(spark, INSTITUTIONS, *({"institution_id": k, "institution_type": t} for k, t in ((10, "x"), (11, "x"), (12, "y"))))
    found = {(r.level, r.institution_type, r.institution_id): tuple(r)[3:] for r in portfolio.institution_concentration(loans, schools).collect()}
    assert len(found) == 8
    assert found["book", None, None] == (4, Decimal(200), 1.0, 10, Decimal(60))
    assert found["type", "x", None] == (2, Decimal(120), 0.6, 10, Decimal(60))
    assert found["type", None, None] == (1, Decimal(50), 0.25, 99, Decimal(50))
    assert found["institution", None, 99] == (1, Decimal(50), 0.25, 99, Decimal(50))


def test_mix_holds_expected_and_observed_categories(spark):
    loans = rows_of(spark, LOANS, *({"loan_id": k, "course_duration_months": m} for k, m in ((1, 12), (1, 12), (2, 12), (3, None), (4, 7))))
    found = quality.distribution_check({"loans": loans}, {"loans": {"course_duration_months": {12: 3, 24: 1}}}).collect()
    assert {r.category: tuple(r)[3:] for r in found} == {
        "12": (2, 0.5, 0.75, -0.25), "24": (0, 0.0, 0.25, -0.25), "7": (1, 0.25, None, None), None: (1, 0.25, None, None),
    }
