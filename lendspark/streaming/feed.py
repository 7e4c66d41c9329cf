"""Structured Streaming jobs over the payment gateway feed.

The feed is a folder of Parquet files that the gateway lands in arrival
(``recorded_at``) order. Every job:

* reads it with the fixed payments schema, never inferring one;
* counts re-sent copies once, however late they or the payment itself land.
  No watermark is used for that, because it would discard late payments;
* writes through ``foreachBatch`` into one folder per micro-batch id, replacing
  that folder, so a batch replayed after a failure rewrites the same files and
  the sink is exactly-once together with the checkpoint.

Every job runs with an available-now trigger: it processes what has landed,
commits, and stops; running it again resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.keys import once_per_key
from lendspark.operators.servicing import loan_balances
from lendspark.rules import AS_OF, SERVICEABLE_STATUSES, SERVICING_RULES
from lendspark.schemas import PAYMENTS

VALID_STATUSES = ("Successful", "Failed", "Pending", "Unallocated")
# Rows of one month that a file of a store takes.
ROWS_PER_FILE = 500_000


def payment_feed(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The landed payment files as a stream with the fixed payments schema."""
    reader = spark.readStream.schema(PAYMENTS).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(source)


def without_resent(feed: DataFrame) -> DataFrame:
    """Drop re-sent copies of a payment; the state keeps one short key per row, so filter the feed first."""
    return feed.dropDuplicates(["payment_id", "recorded_at"])


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- ingest with quarantine


def invalid_reason() -> F.Column:
    """Why a feed row cannot be stored, or NULL for a valid row."""
    status = F.col("payment_status")
    return (
        F.when(F.col("payment_id").isNull(), "missing payment_id")
        .when(F.col("loan_id").isNull(), "missing loan_id")
        .when(F.col("payment_date").isNull(), "missing payment_date")
        .when(status.isNull(), "missing payment_status")
        .when(F.col("payment_amount") < 0, "negative payment_amount")
        .when(~status.isin(*VALID_STATUSES), "unknown payment_status")
    )


def _with_month(feed: DataFrame) -> DataFrame:
    return feed.withColumn("recorded_month", F.date_trunc("month", "recorded_at").cast("date"))


def _rows_per_month(batch: DataFrame) -> dict[dt.date | None, int]:
    """Rows of a micro-batch per ``recorded_month``."""
    return dict(batch.groupBy("recorded_month").count().collect())


def _store_new(batch: DataFrame, batch_id: int, folder: str, key: str, months: dict[dt.date | None, int]) -> None:
    """Add the rows of a micro-batch whose ``key`` isn't in the ``folder`` yet, once each.

    The folder has one partition per micro-batch and, in it, per month of ``recorded_at``. Copies of a
    row share that month, so a batch is compared only with the months it holds
    itself, in earlier batches. A month is written in as many files as its rows need.
    """
    rows = batch.dropDuplicates([key])
    if batch_id > 0:
        earlier = batch.sparkSession.read.schema(batch.schema).parquet(folder.rstrip("/"))
        same_month = F.col("recorded_month").isin([d for d in months if d]) | F.col("recorded_month").isNull()
        earlier = earlier.where(same_month & (F.col("batch_id") < batch_id)).select(key)
        rows = rows.join(earlier, key, "left_anti")
    files = max(1, math.ceil(max(months.values(), default=0) / ROWS_PER_FILE))
    part = F.pmod(F.xxhash64(key), F.lit(files))
    rows.repartition("recorded_month", part).write.mode("overwrite").partitionBy("recorded_month").parquet(_batch_folder(folder, batch_id))


def ingest_payment_feed(feed: DataFrame, store: str, quarantine: str, checkpoint: str):
    """Store each distinct valid payment once, keyed by ``payment_id``; quarantine invalid rows with a reason.

    Returns the finished streaming query. The store is a Parquet folder that is
    compared month by month with what arrives: no state grows, and a payment that lands weeks
    late is stored like any other.
    """
    labelled = _with_month(feed.withColumn("_reason", invalid_reason()))
    fields = PAYMENTS.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        months = _rows_per_month(batch)
        valid = batch.where(F.col("_reason").isNull()).drop("_reason")
        invalid = batch.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
        _store_new(valid, batch_id, store, "payment_id", months)
        _store_new(invalid.withColumn("_copy", F.xxhash64(*fields)), batch_id, quarantine, "_copy", months)

    return _run(labelled.writeStream.foreachBatch(write), checkpoint)


def read_payment_store(spark: SparkSession, store: str) -> DataFrame:
    """The payments store: one row per valid payment, all ten feed columns."""
    return spark.read.schema(PAYMENTS).parquet(store).select(*PAYMENTS.fieldNames())


# ---------------------------------------------------------------- daily collections


def _late_arrival(days: int) -> F.Column:
    """``recorded_at`` more than ``days`` after 00:00 UTC of ``payment_date``."""
    limit = (F.unix_date("payment_date").cast("bigint") + F.lit(days)) * F.lit(86_400_000_000)
    return F.unix_micros("recorded_at") > limit


def daily_collections_stream(feed: DataFrame, output: str, checkpoint: str, late_days: int = 7):
    """Running totals per payment date and method, excluding (but counting) rows that arrive too late.

    Payments are stored once each, by month of arrival, so copies are found without
    keeping every payment in memory. Each micro-batch adds the totals of its new payments.
    """
    facts = ["payment_date", "payment_method", "payment_status", "payment_amount", "recorded_month"]
    copy = F.struct("payment_id", "recorded_at").alias("_copy")
    rows = _with_month(feed).select(*facts, copy, _late_arrival(late_days).alias("_late"))
    on_time = ~F.col("_late")
    status = F.col("payment_status")

    def write(batch: DataFrame, batch_id: int) -> None:
        payments = f"{output}/payments"
        _store_new(batch, batch_id, payments, "_copy", _rows_per_month(batch))
        stored = batch.sparkSession.read.schema(batch.schema).parquet(_batch_folder(payments, batch_id))
        totals = stored.groupBy("payment_date", "payment_method").agg(
            F.sum(F.when(on_time & (status == "Successful"), F.col("payment_amount"))).alias("collected"),
            F.sum(F.when(on_time & (status == "Unallocated"), F.col("payment_amount"))).alias("unallocated"),
            F.count(F.when(on_time & (status == "Failed"), F.lit(1))).alias("failed"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("late_excluded"),
        )
        totals.write.mode("overwrite").parquet(_batch_folder(f"{output}/totals", batch_id))

    return _run(rows.writeStream.foreachBatch(write), checkpoint)


def read_daily_collections(spark: SparkSession, output: str) -> DataFrame:
    """Totals per payment date and method over all micro-batches."""
    zero = F.lit(0).cast("decimal(25,2)")
    return spark.read.parquet(f"{output}/totals").groupBy("payment_date", "payment_method").agg(
        F.coalesce(F.sum("collected"), zero).cast("decimal(25,2)").alias("collected"),
        F.coalesce(F.sum("unallocated"), zero).cast("decimal(25,2)").alias("unallocated"),
        F.sum("failed").alias("failed"),
        F.sum("late_excluded").alias("late_excluded"),
    )


# ---------------------------------------------------------------- late payment alerts


def late_payment_alerts(feed: DataFrame, output: str, checkpoint: str, days: int = 30):
    """One alert row per payment made more than ``days`` after its due date, appended as the feed arrives."""
    delay = F.datediff("payment_date", "due_date")
    alerts = (
        without_resent(feed.where(F.col("due_date").isNotNull() & (delay > days)))
        .select("payment_id", "loan_id", "due_date", "payment_date", delay.alias("days_late"), "payment_status", "recorded_at")
    )
    return _run(alerts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


# ---------------------------------------------------------------- payment gap watchlist


def last_successful_payments(feed: DataFrame, output: str, checkpoint: str):
    """Keep the latest successful payment date per loan; only loans that changed are written each trigger.

    The maximum is idempotent, so re-sent copies cannot change it and need no
    de-duplication state.
    """
    latest = (
        feed.where(F.col("payment_status") == "Successful")
        .groupBy("loan_id")
        .agg(F.max("payment_date").alias("last_successful_date"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def payment_gap_watchlist(
    spark: SparkSession, loans: DataFrame, last_payments: str, as_of: dt.date = AS_OF, gap_days: int = 60, grace_days: int = 90
) -> DataFrame:
    """Active loans without a successful payment for more than ``gap_days`` (or never paid after the grace period)."""
    active = once_per_key(
        loans.select("loan_id", "customer_id", "disbursement_date", "current_loan_status"), "loan_id"
    ).where(F.col("current_loan_status") == "Active")
    latest = (
        spark.read.parquet(last_payments)
        .groupBy("loan_id")
        .agg(F.max("last_successful_date").alias("last_successful_date"))
    )
    joined = active.join(latest, "loan_id", "left")
    since = F.datediff(F.lit(as_of), F.col("last_successful_date"))
    never = F.col("last_successful_date").isNull() & (F.date_add("disbursement_date", grace_days) < F.lit(as_of))
    return joined.where(never | (since > gap_days)).select(
        "loan_id", "customer_id", "disbursement_date", "last_successful_date", since.alias("days_since_payment")
    )


# ---------------------------------------------------------------- running loan balances

def loan_balance_stream(feed: DataFrame, loans: DataFrame, output: str, checkpoint: str):
    """Keep each loan's outstanding principal equal to its ledger over the payments seen so far.

    Successful payments, the only ones that change a balance, are stored as they
    arrive. The ledger of each loan with new ones is then worked out again over all
    that are stored, so the result does not depend on arrival order.
    Changed loans are written per micro-batch; the latest version per loan is
    the current balance.
    """
    spark = loans.sparkSession
    facts = ["payment_id", "loan_id", "payment_sequence_number", "payment_date", "payment_amount", "payment_status"]
    successful = feed.where(F.col("payment_status") == "Successful").select(*facts)

    def write(batch: DataFrame, batch_id: int) -> None:
        payments = f"{output}/payments"
        batch.write.mode("overwrite").parquet(_batch_folder(payments, batch_id))
        seen = spark.read.schema(batch.schema).parquet(payments).where(F.col("batch_id") <= batch_id)
        changed = seen.where(F.col("batch_id") == batch_id).select("loan_id").distinct()
        balances = loan_balances(loans.join(changed, "loan_id", "left_semi"), seen)
        balances.write.mode("overwrite").parquet(_batch_folder(f"{output}/balances", batch_id))

    return _run(successful.writeStream.foreachBatch(write), checkpoint)


def read_loan_balances(spark: SparkSession, loans: DataFrame, output: str) -> DataFrame:
    """Current balance of every serviceable loan: its latest streamed version, or the loan amount if unpaid."""
    book = once_per_key(
        loans.select("loan_id", "loan_amount", "current_loan_status"), "loan_id"
    ).where((F.col("loan_amount") > 0) & F.col("current_loan_status").isin(*SERVICEABLE_STATUSES))
    versions = spark.read.parquet(f"{output}/balances")
    latest = versions.groupBy("loan_id").agg(
        F.max_by(F.struct("outstanding_principal", "applied_payments", "interest_paid"), F.col("batch_id")).alias("v")
    )
    joined = book.join(latest, "loan_id", "left")
    outstanding = F.coalesce(F.col("v.outstanding_principal"), F.col("loan_amount").cast("double"))
    return joined.select(
        "loan_id",
        outstanding.alias("outstanding_principal"),
        F.coalesce(F.col("v.applied_payments"), F.lit(0)).cast("bigint").alias("applied_payments"),
        F.coalesce(F.col("v.interest_paid"), F.lit(0.0)).alias("interest_paid"),
        (outstanding <= F.lit(SERVICING_RULES.paid_off_balance)).alias("paid_off"),
    )
