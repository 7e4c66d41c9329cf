"""Readers for the lending tables and the two hand-kept lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendspark.schemas import INDICATORS, MARKETS, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lending table with its fixed schema.

    The schema is applied, never inferred, and the scan is lazy: Catalyst prunes
    the columns and pushes filters that later operators ask for into the
    Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several lending tables; returns them in the order named."""
    return tuple(read_table(spark, root, name) for name in names)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a table already registered in the session catalog."""
    return spark.table(name)


def lookup_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType, name: str) -> DataFrame:
    """Create a typed lookup from literal rows and register it as view ``name``.

    Lookups are hand-kept and small (tens of rows), which is what makes them
    safe to broadcast into the fact joins.
    """
    df = spark.createDataFrame(list(rows), schema)
    df.createOrReplaceTempView(name)
    return df


def register_lookups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the markets and indicators lookups with fixed schemas and register them by name."""
    markets = spark.read.schema(MARKETS).parquet(table_path(root, "markets"))
    indicators = spark.read.schema(INDICATORS).parquet(table_path(root, "indicators"))
    markets.createOrReplaceTempView("markets")
    indicators.createOrReplaceTempView("indicators")
    return spark.table("markets"), spark.table("indicators")
