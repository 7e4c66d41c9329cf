"""Linked borrowers, anonymous release, loss provision and receipt matching against loops in plain Python."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lendspark.operators import borrowers, receipts
from lendspark.operators.outlook import aged_loans, loss_probabilities
from lendspark.plans import market, outlook, portfolio, servicing
from lendspark.schemas import CUSTOMERS, LOANS
from lendspark.sources.tables import read_table, read_tables

AS_OF = dt.date(2024, 6, 30)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def once(df, key):
    return {r[key]: r for r in df.collect()}


def joined_groups(values):
    """Smallest member of each key's group, where keys that share a value belong together."""
    holders = defaultdict(list)
    for key, found in values.items():
        for value in found:
            holders[value].append(key)
    group = {}
    for start in sorted(values):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in group:
                group[at] = start
                stack.extend(k for v in values[at] for k in holders[v] if k not in group)
    return group


def test_linked_borrowers_equal_a_search(spark, folder):
    details = {
        key: [(c, v) for c in borrowers.SHARED_DETAILS if (v := re.sub(r"^[\s\xa0]+|[\s\xa0]+$", "", row[c] or "").lower())]
        for key, row in once(read_table(spark, folder, "customers"), "customer_id").items()
    }
    group, sums = joined_groups(details), defaultdict(lambda: [0, 0, Decimal(0), 0])
    for key in details:
        sums[group[key]][0] += 1
    for loan in once(read_table(spark, folder, "loans"), "loan_id").values():
        if loan.customer_id in group:
            total = sums[group[loan.customer_id]]
            if loan.loan_status == "Approved":
                total[1] += 1
                total[2] += loan.loan_amount or 0
            total[3] += loan.current_loan_status == "Defaulted"
    found = portfolio.linked_borrowers(spark, folder).collect()
    assert len(found) == len(details)
    assert {r.customer_id: list(r[1:]) for r in found} == {k: [group[k], *sums[group[k]]] for k in details}


def test_a_long_chain_of_borrowers_is_one_group(spark):
    # Made-up details: each customer shares a phone with the one before and a tax id with the next.
    rows = [dict(customer_id=k, mobile_number=f"{(k + 1) // 2}", pan_number=f" P{k // 2} " if k % 3 else f"p{k // 2}") for k in range(40)]
    rows += [dict(customer_id=100, mobile_number="", email="P1"), dict(customer_id=101, mobile_number="", email=None)]
    people = spark.createDataFrame([tuple(r.get(f.name) for f in CUSTOMERS) for r in rows], CUSTOMERS)
    found = {r.customer_id: r.group_id for r in borrowers.linked_borrowers(people, spark.createDataFrame([], LOANS)).collect()}
    assert found == {**{k: 0 for k in range(40)}, 100: 100, 101: 101}


@pytest.mark.parametrize("k", [2, 5])
def test_release_shows_only_what_several_share(spark, folder, k):
    homes = once(market.customer_market_assignment(spark, folder), "customer_id")
    people = once(read_table(spark, folder, "customers"), "customer_id")
    history = once(portfolio.customer_loan_history(spark, folder), "customer_id")
    full = {c: (homes[c].state, homes[c].market_city, p.date_of_birth and p.date_of_birth.year, p.gender) for c, p in people.items()}
    left, want = set(full), []
    for shown in ((0, 1, 2, 3), (0, 2, 3), (0, 3), (0,)):
        def part(c):
            return tuple(full[c][n] if n in shown else None for n in range(4))

        size = Counter(part(c) for c in left)
        done = {c for c in left if size[part(c)] >= k}
        want += [(*part(c), people[c].employment_type, people[c].customer_profile, history[c].applications, history[c].ever_defaulted) for c in done]
        left -= done
    found = portfolio.anonymous_borrower_release(spark, folder, "made up for the test", k).collect()
    assert Counter(tuple(r[1:]) for r in found) == Counter(want)
    shown = Counter(tuple(r[1:5]) for r in found)
    assert min(shown.values()) >= k and len({r.borrower_key for r in found}) == len(found)
    other = {r.borrower_key for r in portfolio.anonymous_borrower_release(spark, folder, "another one", k).collect()}
    assert not other & {r.borrower_key for r in found}


def test_provision_equals_a_walk_through_the_months(spark, folder):
    moves, names = defaultdict(Counter), ["0-30 DPD", "31-60 DPD", "61-90 DPD", "91-180 DPD", "180+ DPD", "Paid off"]
    for r in outlook.roll_rate_matrix(spark, folder).collect():
        if dt.date(2023, 7, 31) <= r.month_end <= AS_OF:
            moves[r.from_bucket][r.to_bucket] += r.loans
    chance = {n: float(n == "180+ DPD") for n in names}
    for _ in range(12):
        step = {n: sum(moves[n][m] * chance[m] for m in names) / sum(moves[n].values()) if moves[n] else chance[n] for n in names}
        chance = {**step, "180+ DPD": 1.0}
    owed = once(servicing.loan_balances(spark, folder), "loan_id")
    held = defaultdict(list)
    for r in aged_loans(*read_tables(spark, folder, "loans", "payments")).where("month_end = '2024-06-30'").collect():
        held[r.to_bucket].append(owed[r.loan_id].outstanding_principal)
    found = once(outlook.credit_loss_provision(spark, folder), "bucket")
    assert set(found) == set(held)
    for bucket, amounts in held.items():
        row = found[bucket]
        assert row.loans == len(amounts) and row.outstanding_principal == pytest.approx(sum(amounts))
        assert row.loss_probability == pytest.approx(chance[bucket]) and row.provision == pytest.approx(sum(amounts) * chance[bucket] * 0.925)


def test_loss_probability_of_a_hand_worked_matrix(spark):
    moves = spark.createDataFrame([("0-30 DPD", "0-30 DPD", 3), ("0-30 DPD", "180+ DPD", 1), ("180+ DPD", "0-30 DPD", 5)], "from_bucket string, to_bucket string, loans int")
    found = {r.bucket: r.loss_probability for r in loss_probabilities(moves, months=2).collect()}
    assert found == {"0-30 DPD": 0.4375, "31-60 DPD": 0.0, "61-90 DPD": 0.0, "91-180 DPD": 0.0, "180+ DPD": 1.0, "Paid off": 0.0}


def greedy(pairs):
    taken, used = {}, set()
    for apart, late, receipt, loan, number in sorted(pairs):
        if receipt not in taken and (loan, number) not in used:
            taken[receipt] = (loan, number)
            used.add((loan, number))
    return taken


def test_receipts_are_matched_best_pair_first(spark, folder):
    loans = once(read_table(spark, folder, "loans"), "loan_id")
    missed = [r for r in servicing.missed_installments(spark, folder).collect() if r.status == "missed" and (loans[r.loan_id].emi_amount or 0) > 0]
    parked = [p for p in once(read_table(spark, folder, "payments"), "payment_id").values() if p.payment_status == "Unallocated"]
    pairs = [
        (abs(p.payment_amount - loans[m.loan_id].emi_amount), (p.payment_date - m.due_date).days, p.payment_id, m.loan_id, m.payment_sequence_number)
        for p in parked for m in missed
        if abs(p.payment_amount - loans[m.loan_id].emi_amount) <= 1 and 0 <= (p.payment_date - m.due_date).days <= 60
    ]
    taken, number = greedy(pairs), Counter(p[2] for p in pairs)
    found = outlook.unallocated_receipt_matching(spark, folder).collect()
    assert len(found) == len(parked)
    assert {r.payment_id: (r.candidates, (r.loan_id, r.payment_sequence_number)) for r in found} == {
        p.payment_id: (number[p.payment_id], taken.get(p.payment_id, (None, None))) for p in parked
    }


def test_competing_receipts_settle_like_one_sorted_list(spark):
    # Made-up pairs that overlap in long chains and in ties.
    pairs = [(Decimal(abs(r - i) % 3) / 10, (r * i) % 4, r, i % 7, i) for r in range(30) for i in range(max(0, r - 4), r + 5)]
    rows = [(r, loan, number, None, apart, late) for apart, late, r, loan, number in pairs]
    frame = spark.createDataFrame(rows, "payment_id bigint, loan_id bigint, payment_sequence_number int, due_date date, amount_difference decimal(16,2), days_late int")
    found = {r.payment_id: (r.loan_id, r.payment_sequence_number) for r in receipts.best_pairs_first(frame).collect()}
    assert found == greedy(pairs)
