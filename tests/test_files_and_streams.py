"""Round trips through CSV and Parquet, and the running-balance stream against the batch ledger."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lendspark.operators import servicing
from lendspark.schemas import CUSTOMERS, LOANS, PAYMENTS
from lendspark.sources.files import csv_export, csv_ingest, parquet_export
from lendspark.streaming import feed


def _customers(spark):
    # Made-up borrowers: a leading-zero national id, a quote and comma in a name, NULLs.
    return spark.createDataFrame(
        [
            (1, "APPL00000001", 'Asha "A", K', dt.date(2000, 2, 29), "F", None, "a@x.com", "ABCDE1234F",
             "012345678901", "Velgate", "Velora", "Student", "good", dt.date(2024, 1, 31), "Verified",
             Decimal("250000.50"), 700),
            (2, None, None, None, None, "9876543210", None, None, None, None, None, None, None,
             dt.date(2023, 12, 1), None, None, None),
        ],
        CUSTOMERS,
    )


def test_csv_export_and_ingest_round_trip(spark, tmp_path):
    customers = _customers(spark)
    counts = {r.table_name: r.rows_written for r in csv_export({"customers": customers}, str(tmp_path)).collect()}
    assert counts == {"customers": 2}
    back = csv_ingest(spark, str(tmp_path / "customers"), "customers")
    assert back.schema == customers.schema
    assert back.exceptAll(customers).count() == 0 and customers.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(tmp_path, "customers", f)).read() for f in os.listdir(tmp_path / "customers")
                   if f.endswith(".csv"))
    assert "2000-02-29" in text and '"Asha ""A"", K"' in text


def test_csv_ingest_accepts_both_date_formats_and_crlf(spark, tmp_path):
    folder = tmp_path / "loans"
    folder.mkdir()
    header = ",".join(LOANS.fieldNames())
    (folder / "a.csv").write_bytes(
        (header + "\r\n" + "1,LOAN0000000001,5,1000.00,7.500,31/01/2024,3,Tuition Fee,24,Approved,900.00,45.10,"
         "15/02/2024,Active\r\n").encode()
    )
    (folder / "b.csv").write_bytes(
        (header + "\n" + "2,LOAN0000000002,6,2000.00,8.250,2024-01-31,3,,,Rejected,0.00,0.00,,Rejected\n").encode()
    )
    rows = {r.loan_id: r for r in csv_ingest(spark, str(folder), "loans").collect()}
    assert rows[1].application_date == rows[2].application_date == dt.date(2024, 1, 31)
    assert rows[1].disbursement_date == dt.date(2024, 2, 15) and rows[2].disbursement_date is None
    assert rows[1].loan_application_number == "LOAN0000000001" and rows[2].loan_purpose is None
    assert rows[1].base_interest_rate == Decimal("7.500")


def test_parquet_export_replaces_earlier_output(spark, tmp_path):
    customers = _customers(spark)
    for _ in range(2):
        parquet_export({"customers": customers}, str(tmp_path), {"customers": "kyc_status"})
    back = spark.read.parquet(str(tmp_path / "customers"))
    assert back.count() == 2


def test_stream_balances_equal_batch_ledger_whatever_the_arrival_order(spark, tmp_path):
    loans = spark.createDataFrame(
        [
            (1, None, 1, None, Decimal("12"), None, 1, None, 12, "Approved", Decimal("1000.00"), None,
             dt.date(2024, 1, 1), "Active"),
            (2, None, 1, None, Decimal("0"), None, 1, None, 12, "Approved", Decimal("600.00"), None,
             dt.date(2024, 1, 1), "Defaulted"),
            (3, None, 1, None, Decimal("9"), None, 1, None, 12, "Approved", Decimal("800.00"), None,
             dt.date(2024, 1, 1), "Closed"),
        ],
        LOANS,
    )
    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up feed: later instalments land first, one row is re-sent, one receipt is unallocated.
    rows = [
        (12, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 1), Decimal("300.00"), 2, "UPI", "Successful", "r", t0),
        (11, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 1), Decimal("300.00"), 1, "UPI", "Successful", "r",
         t0 + dt.timedelta(hours=1)),
        (21, 2, dt.date(2024, 2, 1), dt.date(2024, 2, 1), Decimal("100.00"), 1, "UPI", "Successful", "r",
         t0 + dt.timedelta(hours=2)),
        (21, 2, dt.date(2024, 2, 1), dt.date(2024, 2, 1), Decimal("100.00"), 1, "UPI", "Successful", "r",
         t0 + dt.timedelta(hours=2)),
        (90, 0, dt.date(2024, 2, 1), None, Decimal("50.00"), None, "Cash", "Unallocated", None,
         t0 + dt.timedelta(hours=3)),
        (13, 1, dt.date(2024, 4, 1), dt.date(2024, 4, 1), Decimal("0.00"), 3, "UPI", "Failed", None,
         t0 + dt.timedelta(hours=4)),
    ]
    landing = tmp_path / "landing"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], PAYMENTS).coalesce(1).write.parquet(str(landing / f"slice={i:03d}"))
    source = feed.payment_feed(spark, str(landing / "*"), files_per_trigger=2)
    work = tmp_path / "work"
    feed.loan_balance_stream(source, loans, str(work / "out"), str(work / "chk"))
    streamed = feed.read_loan_balances(spark, loans, str(work / "out"))
    batch = servicing.loan_balances(loans, spark.createDataFrame(rows, PAYMENTS))
    assert streamed.count() == 3
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.where(F.col("loan_id") == 3).first().outstanding_principal == 800.0
