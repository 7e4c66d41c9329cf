"""Prepares the documents of a data folder for training: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``docs``. ``run`` writes each stage's result to the
session's checkpoint folder and reads it back as the next one's documents, so a
lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.decontamination import find_leaks
from lendspark.llm.jobs import TOXIC_AT
from lendspark.llm.minhash_dedup import dedup_texts
from lendspark.llm.mixing import mix_sources, repeat_copies
from lendspark.llm.sharding import shard_by_bytes
from lendspark.llm.toxicity import learn_tagger, score_toxicity
from lendspark.session import work_path
from lendspark.sources.files import write_table
from lendspark.sources.tables import table_path

# Numbers made from texts begin here, above all keys of documents.
FIRST_TEXT_NUMBER = 1 << 62


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the tagger, trained on the folder's ``labels``, does not find toxic."""
    tagger = learn_tagger(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = score_toxicity(docs, tagger, names=("_score", "_spans"))
    return scored.filter(F.col("_score") < TOXIC_AT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles: the one with the smallest key.

    Rows without a key, or with one that other rows have too, are told apart by
    their texts, so that different texts under one key are all looked at. Of
    rows equal in key and text one stays.
    """
    # Lists of keys are written, so that their size is known: a short one is broadcast and the texts stay where they are.
    counts = docs.groupBy(F.col("doc_id").alias("_shared")).count()
    shared = write_table(counts.filter("count > 1 and _shared is not null").select("_shared"), work_path(spark, "shared_keys"))
    by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(FIRST_TEXT_NUMBER)
    rows = docs.join(shared, F.col("doc_id") == F.col("_shared"), "left")
    rows = rows.withColumn("_row", F.when(F.col("doc_id").isNull() | F.col("_shared").isNotNull(), by_text).otherwise(F.col("doc_id")))
    copies = dedup_texts(rows, key="_row").filter("not kept").select("_row").distinct()
    stay = rows.join(write_table(copies, work_path(spark, "copies")), "_row", "left_anti")
    repeated = F.col("_row") >= FIRST_TEXT_NUMBER
    return stay.filter(~repeated).unionAll(stay.filter(repeated).dropDuplicates(["_row"])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's ``benchmark``."""
    found = find_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")), name="_leaks")
    return found.filter(F.size("_leaks") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_copies(mix_sources(docs)).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot."""
    return shard_by_bytes(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
