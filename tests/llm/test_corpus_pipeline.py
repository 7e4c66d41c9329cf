"""The corpus pipeline from end to end. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string"


def text(seed, n=60):
    r = random.Random(seed)
    return " ".join(f"{r.choice('bdfgklmnprst')}{r.choice('aeiou')}{r.randrange(9999)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark):
    """200 clean documents, 40 toxic ones, 20 copies of clean ones and 10 that hold a passage of the benchmark."""
    root = tmp_path_factory.mktemp("corpus")
    passages = [text(9000 + k, 30) for k in range(10)]
    docs = [(k, text(k), None, "ab"[k % 2]) for k in range(200)]
    for k in range(200, 240):
        words = text(k).split()
        words[k % 50] = words[k % 50 + 1] = "badword"
        docs.append((k, " ".join(words), None, "a"))
    docs += [(300 + k, docs[k][1] + " end" * (k % 2), None, "b") for k in range(20)]
    docs += [(400 + k, f"{text(400 + k)} {passages[k]} {text(500 + k)}", None, "b") for k in range(10)]
    tables = {
        "documents": (docs, DOCS),
        "labels": ([(k, int(k >= 200)) for k in range(0, 240)], "doc_id bigint, toxic int"),
        "benchmark": (list(enumerate(passages)), "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = set(range(240)) | set(range(300, 320)) | set(range(400, 410))
    for (name, stage), gone in zip(corpus_pipeline.STAGES, (range(200, 240), range(300, 320), range(400, 410))):
        docs = stage(spark, docs, folder).checkpoint()
        left -= set(gone)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        assert sorted(r.doc_id for r in docs.collect()) == sorted(left), name


def test_shards_hold_the_mix_of_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(range(200))
    assert all(r.text == text(r.doc_id) for r in rows)
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_texts_that_share_a_key_are_all_looked_at(spark):
    one, two, three = text(1), text(2), text(3)
    rows = [(1, one), (2, one + " end"), (3, two), (3, three), (3, three), (None, three), (None, "by itself"), (5, None), (None, None), (6, "")]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sum(t == three for _, t in kept) == 1
    rest = [(1, one), (3, two), (None, "by itself"), (5, None), (None, None), (6, "")]
    assert sorted((r for r in kept if r[1] != three), key=str) == sorted(rest, key=str)
