"""Corpus jobs over a data folder: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.decontamination import find_leaks
from lendspark.llm.embedding_dedup import dedup_embeddings
from lendspark.llm.html_text import extract_main_text
from lendspark.llm.language_id import identify_languages, learn_profiles
from lendspark.llm.license_scan import scan_licenses
from lendspark.llm.minhash_dedup import dedup_texts
from lendspark.llm.mixing import mix_sources
from lendspark.llm.secret_scan import LISTED, scan_secrets
from lendspark.llm.sharding import shard_by_bytes
from lendspark.llm.toxicity import learn_tagger, score_toxicity
from lendspark.llm.url_rules import judge_urls
from lendspark.sources.tables import table_path

# Hand-kept list: host and path prefix to verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_AT = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    mixed = mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, 40 shards of near-equal bytes."""
    docs = _table(spark, root, "documents").withColumn("text_crc32", F.crc32("text"))
    return shard_by_bytes(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training, so that predictions can be tested on it."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for each page's URL, from the listed rules or from rules mined from what they cover."""
    judged = judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence", "because")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from labelled documents that aren't held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    tagger = learn_tagger(docs, _table(spark, root, "labels").filter(~held_out()))
    scored = score_toxicity(docs, tagger, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "spans")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licenses(_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and places."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, _table(spark, root, "benchmark"), keep=["doc_id"]).filter(F.size("leaks") > 0)
    return found.select("doc_id", F.array_sort(F.array_distinct("leaks.item_id")).alias("item_ids"), "leaks")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"), keep=["page_id", "url"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from documents that aren't held out."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    found = identify_languages(docs, learn_profiles(docs.filter(~held_out())), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate embeddings within each label."""
    return dedup_embeddings(_table(spark, root, "embeddings"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles."""
    return dedup_texts(_table(spark, root, "documents"), shingle_words=2)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of each listed kind, and the places of all."""
    found = scan_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in LISTED]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(places(of(*kinds)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
