"""Weighted random choice among the rows of a table, at any size, by an alias table.

An alias table cuts the total weight into equal slots, one per row. A slot
belongs to its row up to some share and to one other row beyond it. A choice takes a
slot at random and then one of its two rows, so it is one equality join, and all
slots are asked for equally often, however uneven the weights are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.draws import keyed_uniform
from lendspark.rules import SEED
from lendspark.session import checkpoint_root, work_path
from lendspark.sources.files import write_table


def running_sums(df: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Adds running sums over all rows in an order, without bringing them into one task.

    Rows are range-partitioned and summed per partition; the totals of the partitions
    before, one row each, are added. The partitioned rows are checkpointed, as a
    partition that is computed again must hold the same ones.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.withColumns(sums).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(*(F.sum(c).alias(f"_{c}") for c in sums))
    totals = totals.select("_part", *(F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in sums))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumns({c: F.sum(c).over(within) for c in sums}).join(F.broadcast(totals), "_part")
    return found.withColumns({c: F.col(c) + F.col(f"_{c}") for c in sums}).drop("_part", *(f"_{c}" for c in sums))


def alias_table(items: DataFrame, key: str, weight: str) -> DataFrame:
    """``slot`` (from 0), ``share`` and the two rows ``own`` and ``other`` of every slot; written as a table.

    ``weight`` holds whole numbers of at least 0, ``key`` is unique. Rows lighter than a
    slot are filled up from heavier ones, in the order of ``key``. Where the next
    heavy row begins follows from running sums of what the light rows lack and what the
    heavy ones have to spare, so no row waits for another. All sums are exact.
    """
    n, total = items.agg(F.count(F.lit(1)), F.sum(weight)).first()
    whole = "decimal(38,0)"
    rows = items.select(F.struct("*").alias("item"), F.col(key).alias("key"), (F.col(weight).cast("decimal(20,0)") * n).cast(whole).alias("w"))
    size = F.lit(total or 0).cast(whole)
    light = F.col("w") < size
    zero = F.lit(0).cast(whole)
    rows = running_sums(
        rows.withColumns({"light": light, "gap": F.abs(F.col("w") - size)}),
        ["key"],
        {
            "place": F.lit(1), "lights": light.cast("int"), "heavies": (~light).cast("int"),
            "lacking": F.when(light, size - F.col("w")).otherwise(zero), "spare": F.when(light, zero).otherwise(F.col("w") - size),
        },
    )
    rows = write_table(rows, work_path(items.sparkSession, "weights"))
    lights, heavies = rows.where("light"), rows.where("not light")
    # Along the line of what is lacking: the ends of heavy rows, the ends of light rows, and their beginnings.
    marks = [
        heavies.select(F.col("spare").alias("at"), F.lit(0).alias("kind"), "place"),
        lights.select(F.col("lacking").alias("at"), F.lit(1).alias("kind"), "place"),
        lights.select((F.col("lacking") - F.col("gap")).alias("at"), F.lit(2).alias("kind"), "place"),
    ]
    passed = {"heavies_before": (F.col("kind") == 0).cast("int"), "lights_before": (F.col("kind") == 1).cast("int")}
    met = running_sums(reduce(DataFrame.unionAll, marks), ["at", "kind", "place"], passed)

    givers = heavies.select(F.col("heavies").alias("giver"), F.col("item").alias("other"))
    filled = lights.join(met.where("kind = 2").select("place", (F.col("heavies_before") + 1).alias("giver")), "place").join(givers, "giver")
    filled = filled.select("place", F.col("w").alias("part"), F.col("item").alias("own"), "other")
    # A heavy row keeps what is left once the light row at its end is filled up; the next heavy row fills its slot.
    ends = lights.select(F.col("lights").alias("last"), F.col("lacking").alias("given"))
    own = heavies.join(met.where("kind = 0").select("place", (F.col("lights_before") + 1).alias("last")), "place").join(ends, "last", "left")
    left = F.when(F.col("spare") == 0, size).otherwise(F.col("spare") + size - F.col("given"))
    own = own.select("place", left.alias("part"), F.col("item").alias("own"), (F.col("heavies") + 1).alias("giver")).join(givers, "giver", "left")
    slots = filled.unionByName(own.select("place", "part", "own", "other")).select(
        (F.col("place") - 1).cast("bigint").alias("slot"), F.try_divide(F.col("part").cast("double"), size.cast("double")).alias("share"), "own", "other"
    )
    return write_table(slots, work_path(items.sparkSession, "alias_table"))


def choose_weighted(rows: DataFrame, key: str, table: DataFrame, tag: str, name: str, seed: int = SEED) -> DataFrame:
    """Adds a column ``name``: a row of the alias table's items, drawn by weight with draws keyed by ``key``.

    The table is read from files, so its size is known: Spark broadcasts it if it is small and
    shuffles both sides by slot otherwise.
    """
    slot = F.floor(keyed_uniform(F.col(key), f"{tag}:slot", seed) * table.count()).cast("bigint")
    own = keyed_uniform(F.col(key), f"{tag}:share", seed) < F.col("share")
    return rows.withColumn("slot", slot).join(table, "slot").withColumn(name, F.when(own, F.col("own")).otherwise(F.coalesce("other", "own"))).drop("slot", "share", "own", "other")
