"""Payment-feed streams over made-up rows, stopped halfway and resumed, against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendspark.operators import servicing
from lendspark.schemas import LOANS, PAYMENTS
from lendspark.streaming import feed

DAY = dt.timedelta(days=1)


def payment(key, loan, paid, due=None, amount="100.00", method="UPI", status="Successful", arrives=0):
    """A made-up row that reaches the feed ``arrives`` days after its payment date."""
    day = paid or dt.date(2024, 1, 1)
    recorded = dt.datetime(day.year, day.month, day.day, 0, 0, tzinfo=dt.timezone.utc) + arrives * DAY
    return (key, loan, paid, due, Decimal(amount), 1, method, status, None, recorded)


def date(month, day):
    return dt.date(2024, month, day)


# Made-up feed. Rows 1 and 4 are sent again in the second half; row 9 lands there long after its payment.
FIRST = [
    payment(1, 10, date(1, 5), date(1, 1)),
    payment(1, 10, date(1, 5), date(1, 1)),
    payment(2, 10, date(1, 5), date(1, 5), amount="0.00", status="Failed"),
    payment(3, 0, date(1, 5), amount="40.00", status="Unallocated", arrives=7),
    payment(4, 11, date(3, 2), date(1, 31)),
    payment(5, 11, date(3, 1), date(1, 31), method=None),
    payment(6, None, date(1, 6)),
]
SECOND = [
    payment(1, 10, date(1, 5), date(1, 1)),
    payment(4, 11, date(3, 2), date(1, 31)),
    payment(7, 12, date(5, 20), date(5, 20), amount="-5.00", status="Reversed"),
    payment(8, 12, date(5, 20), date(5, 20), amount="5.50"),
    payment(9, 10, date(1, 5), date(1, 5), amount="7.00", arrives=8),
    payment(10, 12, date(5, 21), date(5, 20), status="Odd"),
    payment(11, 13, None),
]


@pytest.fixture
def two_runs(spark, tmp_path):
    """Runs a job over the first half of the feed, and again after the second half has landed."""

    def run(job):
        for number, rows in enumerate((FIRST, SECOND)):
            spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.parquet(str(tmp_path / "landing" / f"slice={number}"))
            job(feed.payment_feed(spark, str(tmp_path / "landing" / "*"), files_per_trigger=1))

    return run


def test_valid_payments_are_stored_once_and_others_set_aside(spark, tmp_path, two_runs):
    store, aside, checkpoint = (str(tmp_path / name) for name in ("store", "quarantine", "checkpoint"))
    two_runs(lambda source: feed.ingest_payment_feed(source, store, aside, checkpoint))
    stored = feed.read_payment_store(spark, store)
    assert sorted(r.payment_id for r in stored.collect()) == [1, 2, 3, 4, 5, 8, 9]
    wanted = {r[0]: r for r in FIRST + SECOND}
    row = stored.where("payment_id = 9").first()
    assert (row.loan_id, row.payment_date, row.payment_amount) == (wanted[9][1], wanted[9][2], wanted[9][4])
    assert {r.payment_id: r.reason for r in spark.read.parquet(aside).collect()} == {
        6: "missing loan_id", 7: "negative payment_amount", 10: "unknown payment_status", 11: "missing payment_date",
    }


def test_daily_totals_count_resent_rows_once_and_late_rows_apart(spark, tmp_path, two_runs):
    totals, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    two_runs(lambda source: feed.daily_collections_stream(source, totals, checkpoint, late_days=7))
    wanted = defaultdict(lambda: [Decimal(0), Decimal(0), 0, 0])
    for _, _, paid, _, amount, _, method, status, _, recorded in {r[0]: r for r in FIRST + SECOND}.values():
        total = wanted[paid, method]
        if paid and recorded > dt.datetime(paid.year, paid.month, paid.day, tzinfo=dt.timezone.utc) + 7 * DAY:
            total[3] += 1
        elif paid and status in ("Successful", "Unallocated"):
            total[status == "Unallocated"] += amount
        elif status == "Failed":
            total[2] += 1
    got = feed.read_daily_collections(spark, totals).collect()
    assert {(r.payment_date, r.payment_method): [r.collected, r.unallocated, r.failed, r.late_excluded] for r in got} == wanted
    # Copies are looked up in the stored payments, not in a state that holds every payment.
    assert not (tmp_path / "checkpoint" / "state").exists()
    # Exactly seven days after its date a row still counts; the next day it doesn't.
    assert wanted[date(1, 5), "UPI"] == [100, 40, 1, 1]


def test_one_alert_for_each_payment_over_thirty_days_late(spark, tmp_path, two_runs):
    alerts, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    two_runs(lambda source: feed.late_payment_alerts(source, alerts, checkpoint, days=30))
    # Payment 5 comes exactly 30 days after its due date.
    assert [(r.payment_id, r.loan_id, r.days_late) for r in spark.read.parquet(alerts).collect()] == [(4, 11, 31)]


def test_watchlist_of_loans_without_recent_payments(spark, tmp_path, two_runs):
    latest, checkpoint = str(tmp_path / "latest"), str(tmp_path / "checkpoint")
    two_runs(lambda source: feed.last_successful_payments(source, latest, checkpoint))
    as_of = date(5, 1)

    def loan(key, status="Active", disbursed=date(1, 1)):
        return (key, None, 1, None, Decimal("9"), None, 1, None, 12, "Approved", Decimal("800.00"), None, disbursed, status)

    # Loan 11 was last paid 60 days before, loan 10 longer ago. Loans 20 and 21 were never paid; 21 is 90 days old.
    book = [loan(10), loan(10), loan(11), loan(12), loan(20), loan(21, disbursed=as_of - 90 * DAY), loan(22, "Closed"), loan(23, disbursed=None)]
    listed = feed.payment_gap_watchlist(spark, spark.createDataFrame(book, LOANS), latest, as_of)
    got = {r.loan_id: (r.last_successful_date, r.days_since_payment) for r in listed.collect()}
    assert got == {10: (date(1, 5), 117), 20: (None, None)}
    later = feed.payment_gap_watchlist(spark, spark.createDataFrame(book, LOANS), latest, as_of + DAY)
    assert {r.loan_id for r in later.where(F.col("loan_id") < 22).collect()} == {10, 11, 20, 21}


def test_a_month_of_the_store_is_written_in_as_many_files_as_it_needs(spark, tmp_path, two_runs, monkeypatch):
    monkeypatch.setattr(feed, "ROWS_PER_FILE", 1)
    # Spark would join files as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store, aside, checkpoint = (str(tmp_path / name) for name in ("store", "quarantine", "checkpoint"))
    two_runs(lambda source: feed.ingest_payment_feed(source, store, aside, checkpoint))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = feed.read_payment_store(spark, store)
    assert sorted(r.payment_id for r in stored.collect()) == [1, 2, 3, 4, 5, 8, 9]
    assert len(spark.read.parquet(store).where("batch_id = 0 and recorded_month = date'2024-01-01'").select(F.input_file_name()).distinct().collect()) > 1


def test_only_loans_with_new_payments_get_a_new_balance(spark, tmp_path, two_runs):
    # Made-up loans. Loan 14 is never paid; loan 11 is in the second half of the feed only by a row sent again.
    book = [(k, None, 1, None, Decimal("9"), None, 1, None, 12, "Approved", Decimal("800.00"), None, date(1, 1), "Active") for k in (10, 11, 12, 13, 14)]
    loans = spark.createDataFrame(book, LOANS)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    two_runs(lambda source: feed.loan_balance_stream(source, loans, out, checkpoint))
    written = spark.read.parquet(f"{out}/balances")
    assert sorted((r.batch_id, r.loan_id) for r in written.collect()) == [(0, 10), (0, 11), (1, 10), (1, 11), (1, 12), (1, 13)]
    ledger = servicing.loan_balances(loans, spark.createDataFrame(FIRST + SECOND, PAYMENTS))
    balances = feed.read_loan_balances(spark, loans, out)
    assert balances.count() == 5 and balances.exceptAll(ledger).count() == 0
