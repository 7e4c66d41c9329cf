"""Groupings of payments are dealt over more tasks as the table grows."""

import datetime as dt
from decimal import Decimal

import pytest

from lendspark.functions import keys
from lendspark.operators import outlook, servicing
from lendspark.schemas import LOANS, PAYMENTS

DAY = dt.date(2024, 1, 1)


@pytest.fixture
def payments(spark):
    # Made-up payments: 40 loans that each pay one instalment twice.
    rows = [(k, k // 2, DAY, DAY, Decimal("9.00"), 1, "UPI", "Successful", None, dt.datetime(2024, 1, 2)) for k in range(80)]
    return spark.createDataFrame(rows, PAYMENTS)


def test_repeated_instalments_are_grouped_in_tasks_of_bounded_size(payments, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 4)
    found = servicing.duplicate_payments(payments)
    assert found.rdd.getNumPartitions() == 20
    assert {(r.payment_ids, r.total_paid) for r in found.collect()} == {(2, Decimal("18.00"))}


def test_loans_are_aged_in_tasks_of_bounded_size(spark, payments, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 4)
    book = [(k, None, 1, None, Decimal("9"), None, 1, None, 12, "Approved", Decimal("800.00"), Decimal("9.00"), DAY, "Active") for k in range(40)]
    aged = outlook.aged_loans(spark.createDataFrame(book, LOANS), payments)
    assert aged.rdd.getNumPartitions() == 20
    assert aged.count() == 40 * 6
