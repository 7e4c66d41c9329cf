"""File import and export of the lending tables: headed CSV in and out, Parquet publishing.

Row counts of every write are taken with an ``Observation`` on the written
frame, so a table is scanned once per export and only the counts reach the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from lendspark.schemas import TABLES

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def csv_ingest(
    spark: SparkSession, path: str, table: str | StructType = "loans", date_formats: tuple[str, ...] = DATE_FORMATS,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV files with a table's fixed schema.

    Nothing is inferred: text stays text (leading zeros kept), decimals keep
    their scale, empty fields are NULL. Date columns are read as text and
    parsed with each accepted format in turn, so files written with
    ``dd/MM/yyyy`` and files written with ``yyyy-MM-dd`` load alike. CRLF and
    LF line ends are both accepted. Each file's header must name the schema's
    columns in order, and a date that fits no format is an error: nothing is
    loaded into the wrong field or lost. Set ``multi_line`` for files with line
    breaks inside quoted text; such files are read by one task each.
    """
    schema = TABLES[table] if isinstance(table, str) else table
    as_text = StructType(
        [StructField(f.name, StringType(), True) if isinstance(f.dataType, DateType) else f for f in schema.fields]
    )
    raw = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("quote", "\"")
        .option("escape", "\"")
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .csv(path)
    )
    parsed = []
    for field in schema.fields:
        if isinstance(field.dataType, DateType):
            text = F.trim(F.col(field.name))
            wrong = F.raise_error(F.concat(F.lit(f"unreadable date in {field.name}: "), text)).cast("date")
            dates = F.coalesce(*(F.try_to_date(text, fmt) for fmt in date_formats), wrong)
            parsed.append(F.when(F.length(text) > 0, dates).alias(field.name))
        else:
            parsed.append(F.col(field.name))
    return raw.select(*parsed)


def iso_date_columns(df: DataFrame) -> DataFrame:
    """Dates as ``yyyy-MM-dd`` text and timestamps as ISO-8601 UTC text, chosen by column type."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, DateType):
            cols.append(F.date_format(col, "yyyy-MM-dd").alias(field.name))
        elif isinstance(field.dataType, TimestampType):
            utc = F.to_utc_timestamp(col, tz)
            cols.append(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(field.name))
        else:
            cols.append(col)
    return df.select(*cols)


def _counted_write(df: DataFrame, name: str, write) -> int:
    observation = Observation(f"rows_{name}")
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def csv_export(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write each table as a folder of headed UTF-8 CSV files with ISO dates.

    NULL is an empty field; a field holding the delimiter, a quote or a line
    break is quoted with inner quotes doubled, as relational loaders expect.
    Returns rows written per table (headers excluded).
    """
    counts = []
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"

        def write(frame: DataFrame, target: str = target) -> None:
            (
                frame.write.mode("overwrite")
                .option("header", True)
                .option("encoding", "UTF-8")
                .option("quote", '"')
                .option("escape", '"')
                .option("nullValue", "")
                .option("emptyValue", '""')
                .option("lineSep", "\n")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(target)
            )

        counts.append((name, _counted_write(iso_date_columns(df), name, write)))
    return _report(next(iter(tables.values())).sparkSession, counts)


def parquet_export(
    tables: Mapping[str, DataFrame], path: str, partition_by: Mapping[str, str] | None = None
) -> DataFrame:
    """Publish each table as its own Parquet folder under ``path``, replacing the previous version.

    ``partition_by`` optionally names a partition column per table, so readers
    of one slice (a month, a status) prune the rest. Returns rows written per
    table.
    """
    partition_by = partition_by or {}
    counts = []
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        column = partition_by.get(name)

        def write(frame: DataFrame, target: str = target, column: str | None = column) -> None:
            writer = frame.write.mode("overwrite")
            if column:
                writer = writer.partitionBy(column)
            writer.parquet(target)

        counts.append((name, _counted_write(df, name, write)))
    return _report(next(iter(tables.values())).sparkSession, counts)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and return the table read back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor costs a re-read, not a recomputation of the job.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)
