"""Very long texts, clashing column names and repeated rows. All texts, pages and vectors are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from lendspark.llm.decontamination import find_leaks
from lendspark.llm.html_text import main_text
from lendspark.llm.language_id import identify_languages, learn_profiles
from lendspark.llm.license_scan import scan_licenses
from lendspark.llm.minhash_dedup import dedup_texts
from lendspark.llm.mixing import mix_sources
from lendspark.llm.sharding import shard_by_bytes
from lendspark.llm.toxicity import learn_tagger, score_toxicity

DOCS = "doc_id bigint, text string, lang string, source string"
LONG = 300_000


@pytest.fixture(scope="module")
def long_words():
    r = random.Random(4)
    return [f"w{r.randrange(50_000)}" for _ in range(LONG)]


@pytest.fixture(scope="module")
def tagger(spark):
    r = random.Random(5)
    rows = [(k, " ".join(f"calm{r.randrange(200)}" for _ in range(20)) + " badword" * (k % 4 == 0), None, None) for k in range(200)]
    return learn_tagger(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id bigint, toxic int"))


def test_the_end_of_a_very_long_text_counts(spark, long_words, tagger):
    """What is looked for stands in the last words of texts of 300,000 words."""
    item = "these twelve words or more stand in a benchmark item and nowhere else at all"
    body = " ".join(long_words)
    docs = spark.createDataFrame([(1, f"{body} {item}", None, "a"), (2, f"{body} mit license", None, "a"), (3, f"{body} badword badword", None, "a")], DOCS)
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    leaks = {r.doc_id: [(x.item_id, x.word) for x in r.leaks] for r in find_leaks(docs, bench).collect()}
    assert leaks == {1: [(7, LONG)], 2: [], 3: []}
    found = {r.doc_id: (r.n_words, r.first_word, r.base_labels) for r in scan_licenses(docs).collect()}
    assert found == {1: (LONG + len(item.split()), None, ""), 2: (LONG + 2, LONG, "mit"), 3: (LONG + 2, None, "")}
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in score_toxicity(docs, tagger).collect()}
    assert any(start <= len(body) + 1 < end for start, end in spans[3])


def test_very_long_copies_are_linked_by_their_whole_texts(spark, long_words):
    copy, half = list(long_words), list(long_words)
    copy[-1000:] = [f"x{k}" for k in range(1000)]
    half[LONG // 2 :] = [f"y{k}" for k in range(LONG // 2)]
    docs = spark.createDataFrame([(k, " ".join(t), None, None) for k, t in enumerate((long_words, copy, half))], DOCS)
    assert {r.doc_id: r.component_id for r in dedup_texts(docs).collect()} == {0: 0, 1: 0, 2: 2}


def test_a_very_long_article_is_extracted_whole():
    parts = [f"Paragraph {k}, with some words, and then some more of them." for k in range(20_000)]
    page = "<nav><a href=x>Menu</a></nav><article>" + "".join(f"<p>{p}</p>" for p in parts) + "</article><footer>us</footer>"
    assert main_text(page) == "\n".join(parts)
    deep = "<div>" * 3000 + "<p>Some words, and more of them, in a deep place.</p>" + "</div>" * 3000
    assert main_text(deep) == "Some words, and more of them, in a deep place."


def test_columns_with_clashing_names_and_repeated_rows(spark, tagger):
    """A column named like an added one is replaced, and each repeated row gets its own result."""
    rows = [(1, "some calm words here", "aa", "a"), (1, "some calm words here", "aa", "a"), (2, "badword badword", "bb", None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    profiles = learn_profiles(docs)
    jobs = {
        "language": lambda d: identify_languages(d, profiles),
        "toxicity": lambda d: score_toxicity(d, tagger),
        "licenses": scan_licenses,
        "mix": mix_sources,
        "shards": shard_by_bytes,
        "copies": dedup_texts,
        "leaks": lambda d: find_leaks(d, spark.createDataFrame([(1, "badword badword")], "item_id bigint, text string")),
    }
    for name, job in jobs.items():
        plain = job(docs)
        clashing = docs
        for column in set(plain.columns) - set(docs.columns):
            clashing = clashing.withColumn(column, F.lit("mine"))
        got = job(clashing)
        assert sorted(got.columns) == sorted(plain.columns), name
        assert got.count() == 4, name
        order = sorted(plain.columns)
        assert sorted(map(str, got.select(order).collect())) == sorted(map(str, plain.select(order).collect())), name
