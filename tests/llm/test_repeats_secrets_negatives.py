"""Periodic runs, secrets and hard negatives against brute force. All texts, keys, passwords and vectors are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.llm.hard_negatives import exact_scores, mine_hard_negatives
from lendspark.llm.repeats import collapse_repeats
from lendspark.llm.secret_scan import SecretRule, scan_secrets
from lendspark.llm.trigrams import trigram_query

DOCS = "doc_id bigint, text string, runs string, secrets int"
VECTORS = "vec_id bigint, embedding array<double>, label string, rank int"


def plain_runs(words, least=12):
    """All (start, end, period), lag by lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - start >= max(least, 2 * q):
                found.setdefault((start, at + q), q)
            at += at == start
    return sorted((a, q, b) for (a, b), q in found.items())


def repetitive_texts():
    r, texts = random.Random(3), []
    for k in range(400):
        words = [r.choice("aAbc") + str(r.randrange(r.choice([1, 2, 40]))) for _ in range(r.randrange(60))]
        if k % 2:
            period = [f"p{r.randrange(5)}" for _ in range(r.randrange(1, 15))]
            words = words[:20] + (period * 30)[: r.randrange(10, 70)] + words[20:]
        texts.append(r.choice([" ", "\n", " \t "]).join(words) + r.choice(["", " ", "\n"]))
    return [*texts, "x " * 5000, "ünï çode " * 8, "\x00 \x00", "", " \n", None]


def test_runs_equal_a_scan_of_all_lags(spark):
    texts = repetitive_texts()
    docs = spark.createDataFrame([(k, t, "old", 1) for k, t in enumerate(texts)] + [(1, texts[1], "old", 1)], DOCS)
    rows = collapse_repeats(docs).collect()
    assert len(rows) == len(texts) + 1 and set(rows[0].asDict()) == {"doc_id", "text", "secrets", "n_words", "runs", "collapsed"}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = [(0, 1, 5000)] if len(words) == 5000 else plain_runs(words)
        assert [tuple(x) for x in row["runs"]] == [(a, b - a, q) for a, q, b in runs] and row["n_words"] == len(words)
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if not any(a + q <= k < b for a, q, b in runs))


def test_shorter_runs_can_be_asked_for(spark):
    docs = spark.createDataFrame([(1, "a b a b c c d e f d e f", None, None)], DOCS)
    assert [tuple(x) for x in collapse_repeats(docs, min_words=4).first()["runs"]] == [(0, 4, 2), (6, 6, 3)]


def test_trigram_queries():
    def query(pattern):
        return {" ".join(sorted(s)) for s in trigram_query(pattern)}

    assert query("Token") == {"ken oke tok"} and query("(abc|bcde)x?") == {"abc", "bcd cde"}
    assert query("ab_?c[de]") == {"_cd ab_ b_c", "_ce ab_ b_c", "abc bcd", "abc bce"}
    assert query("abc.*xyz") == {"abc xyz"} and query("(abc)+") == {"abc"} and query("(ab){2}") == {"aba bab"}
    assert query("[a-z]+") == query("ab.cd") == query("a|bcd") == query("(abc)*") == query("(abc)?") == set()


def secret_texts():
    r = random.Random(4)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ": ", " ", '"', "'", "AKIA", "K3Y9" * 4, "abcdef0123456789", "ab12", "x" * 14, "é", "😀", "\n", "eyJ"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(1, 30))) for _ in range(600)]
    return [*texts, "word " * 30_000 + "token=abcdefghijklmnop", "ghp_" + "a1B2" * 10, "-----BEGIN RSA PRIVATE KEY-----", "", None]


def test_secrets_equal_a_plain_search(spark):
    texts = secret_texts()
    docs = spark.createDataFrame([(k, t, "mine", k) for k, t in enumerate(texts)] + [(0, texts[0], "mine", 0)] * 3, DOCS)
    rows = scan_secrets(docs).collect()
    assert len(rows) == len(texts) + 3 and {r["runs"] for r in rows} == {"mine"}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in rows:
        text = row["text"] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ["assign", "access", "hex"]
        assert [(s["start"], listed.index(s["kind"]), s["end"]) for s in row["secrets"] if s["kind"] in listed] == sorted(want)
    more = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in rows}
    assert more[601] == ["repository_token"] and more[602] == ["private_key"]


def test_rules_of_ones_own(spark):
    docs = spark.createDataFrame([(1, "id 4711 and ID 12", None, None)], DOCS)
    found = scan_secrets(docs, [SecretRule("id", r"id (\d+)", 3, 1, ignore_case=True)]).first()["secrets"]
    assert [tuple(s) for s in found] == [("id", 0, 7)]


@pytest.mark.parametrize("largest", [1, 300, 1 << 20, 1 << 25])
def test_packed_scores_are_exact(largest):
    r = np.random.default_rng(largest)
    for width in (1, 64, 700):
        a, b = (r.integers(-largest, largest + 1, (n, width)) for n in (5, 11))
        assert (exact_scores(a, b) == a @ b.T).all()
    assert exact_scores(np.zeros((2, 3)), np.zeros((1, 3))).tolist() == [[0], [0]]


def test_hard_negatives_equal_brute_force(spark):
    r = np.random.default_rng(8)
    centers = r.normal(size=(6, 24))
    vectors = centers[r.integers(0, 6, 300)] + r.normal(size=(300, 24)) * 0.4
    vectors[200:230] = vectors[0]  # ties
    labels = [str(x) for x in r.integers(0, 4, 300)]
    rows = [(k, [float(x) for x in v], labels[k], k) for k, v in enumerate(vectors)]
    odd = [(900, None, "1", 0), (950, [], "1", 0), (1000, [None] * 24, "1", 0), (1050, [float("inf")] * 24, "1", 0), (1100, rows[0][1], None, 0), (1150, [1.0, 2.0], "1", 0), (None, rows[3][1], "3", 0)]
    got = mine_hard_negatives(spark.createDataFrame(rows + odd[:-1], VECTORS), F.col("vec_id") % 10 == 0).collect()
    whole, want = np.floor(256 * vectors).astype(int), set()
    for a in range(0, 300, 10):
        scores = (whole @ whole[a]).tolist()
        order = sorted((k for k in range(300) if k != a), key=lambda k: (-scores[k], k))
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fit = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            want |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fit, 1)}
    assert len(want) > 300 and len(got) == len(want) and {tuple(x) for x in got} == want
    # A null id can't be an anchor, and repeated rows are rows of their own.
    twice = mine_hard_negatives(spark.createDataFrame(rows[:40] * 2 + odd, VECTORS), F.col("vec_id") == 0).collect()
    assert twice and all(x["anchor_id"] == 0 for x in twice) and 0 in {x["positive_id"] for x in twice}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert collapse_repeats(docs).count() == scan_secrets(docs).count() == mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
