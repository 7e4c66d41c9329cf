"""Market-expansion jobs over a data folder of lending tables.

Each job takes a session and the folder that holds ``{table}.parquet`` and
returns a lazy ``DataFrame``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import market as ops
from lendspark.rules import EXPANSION_BUDGET
from lendspark.sources.tables import read_tables


def _market_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    return read_tables(spark, root, "markets", "customers", "loans", "indicators")


def market_penetration(spark: SparkSession, root: str, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Presence, performance and opportunity per eligible market and indicator tuple."""
    return ops.market_penetration(*_market_inputs(spark, root), aliases=aliases)


def prioritized_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every market row scored, valued and given an expansion tier."""
    return ops.prioritize_markets(ops.market_penetration(*_market_inputs(spark, root)))


def board_report(spark: SparkSession, root: str, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """The board's expansion plan: tiers with investment, revenue, ROI, funding advice and entry order."""
    return ops.board_report(*_market_inputs(spark, root), aliases=aliases)


def market_briefs(spark: SparkSession, root: str) -> DataFrame:
    """One investment brief per scored market row."""
    return ops.market_briefs(ops.prioritize_markets(ops.market_penetration(*_market_inputs(spark, root))))


def market_scores_for_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Each eligible market scored once against one indicator year."""
    return ops.market_scores_for_year(*_market_inputs(spark, root), year=year)


def funding_allocation(spark: SparkSession, root: str, year: int = 2024, budget: float = EXPANSION_BUDGET) -> DataFrame:
    """Each viable market's share of the expansion budget, in entry order."""
    return ops.funding_allocation(*_market_inputs(spark, root), year=year, budget=budget)


def unmatched_customer_cities(spark: SparkSession, root: str) -> DataFrame:
    """Customer city spellings that match no market, with the market they probably mean."""
    markets, customers = read_tables(spark, root, "markets", "customers")
    return ops.unmatched_customer_cities(customers, markets)


def customer_market_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The market, state and tier of every customer."""
    return ops.assign_markets(*read_tables(spark, root, "customers", "markets"))
