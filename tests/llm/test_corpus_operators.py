"""Corpus operators against brute force, round trips and hand-made rows. All texts, pages and vectors are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.llm import minhash_dedup
from lendspark.operators.components import connected_components
from lendspark.llm.decontamination import MASKS, find_leaks
from lendspark.llm.embedding_dedup import dedup_embeddings
from lendspark.llm.html_text import main_text
from lendspark.llm.language_id import identify_languages, learn_profiles
from lendspark.llm.license_scan import scan_licenses
from lendspark.llm.minhash_dedup import dedup_texts
from lendspark.llm.mixing import mix_sources, repeat_copies
from lendspark.llm.sharding import shard_by_bytes
from lendspark.llm.toxicity import learn_tagger, score_toxicity
from lendspark.llm.url_rules import judge_urls, mine_rules

DOCS = "doc_id bigint, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed, pool=400):
    r = random.Random(seed)
    return [f"w{r.randrange(pool)}" for _ in range(n)]


def smallest_reachable(ids, linked):
    """Component of each id by plain search."""
    found = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = start
                stack.extend(b for b in ids if b not in found and linked(at, b))
    return found


def edited_copies():
    """Families of a text and its edited copies, repeats, short and odd texts."""
    r, texts = random.Random(5), []
    for family in range(6):
        base = words(120, family)
        for copy in range(12):
            text = list(base)
            for _ in range(copy):
                text[r.randrange(len(text))] = f"x{r.randrange(9999)}"
            texts.append(" ".join(text))
    return texts + [texts[0], texts[0].upper(), None, "", " \n", "one", "One", "one two", "ünï çode", "\x00 odd"]


@pytest.mark.parametrize("size", [2, 5])
def test_text_components_equal_brute_force(spark, size):
    texts = edited_copies()
    got = dedup_texts(spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS), shingle_words=size).collect()

    def shingles(text):
        w = [x.lower() if x.isascii() else x for x in WORD.findall(text or "")]
        return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    near = smallest_reachable(range(len(texts)), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {k: (len(sets[k]), near[k], near[k] == k) for k in near}


def test_near_copies_meet_among_texts_of_common_words(spark):
    r, pool = random.Random(9), [f"w{k}" for k in range(120)]
    texts = [r.sample(pool, 60) for _ in range(4000)]
    # Unrelated texts share a third of their words; each of the last ones is a copy with six words replaced.
    texts += [text[6:] + [f"x{k}.{n}" for n in range(6)] for k, text in enumerate(texts[:100])]
    got = dedup_texts(spark.createDataFrame([(k, " ".join(t), None, None) for k, t in enumerate(texts)], DOCS), shingle_words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k - 4000 if k >= 4000 else k for k in range(4100)}


def test_every_near_copy_is_found_in_a_large_family_of_similar_texts(spark):
    # All texts take 210 of the same 255 words, so any two are similar, but too little for a link. Each of the last ones is a copy with 20 words replaced.
    r, originals, copies = np.random.default_rng(3), 500, 200
    has = np.zeros((originals + copies, 255), int)
    for k in range(originals):
        has[k, r.permutation(255)[:210]] = 1
    for k in range(originals, originals + copies):
        has[k] = has[k - originals]
        out, new = (r.permutation(np.flatnonzero(has[k] == n))[:20] for n in (1, 0))
        has[k, out], has[k, new] = 0, 1
    both = has @ has.T
    near = smallest_reachable(range(len(has)), lambda a, b: 100 * both[a, b] >= 80 * (420 - both[a, b]))
    assert len(set(near.values())) == originals
    texts = [" ".join(f"w{n}" for n in np.flatnonzero(row)) for row in has]
    got = dedup_texts(spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS), shingle_words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == near


def test_edited_copies_of_one_text_do_not_all_meet(spark, monkeypatch):
    # Each text has 24 of the base's 200 words replaced, too many for a link to any other. Each of the last ones is a copy with 10 more replaced.
    r, originals, copies, met = random.Random(4), 600, 50, []

    def edited(text, number, name):
        text = list(text)
        for k in r.sample(range(len(text)), number):
            text[k] = f"{name}.{k}"
        return text

    texts = [edited([f"w{k}" for k in range(200)], 24, f"x{n}") for n in range(originals)]
    texts += [edited(text, 10, f"y{n}") for n, text in enumerate(texts[:copies])]
    search = minhash_dedup._pairs_across
    monkeypatch.setattr(minhash_dedup, "_pairs_across", lambda *args: met.append(search(*args)) or met[-1])
    got = dedup_texts(spark.createDataFrame([(k, " ".join(t), None, None) for k, t in enumerate(texts)], DOCS), shingle_words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k % originals for k in range(len(texts))}
    assert sum(pairs.count() for pairs in met) < 10 * len(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert dedup_texts(docs).count() == mix_sources(docs).count() == shard_by_bytes(docs).count() == scan_licenses(docs).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string"), {"net/": "block"}).count() == 0
    assert identify_languages(docs, learn_profiles(docs)).count() == 0
    assert dedup_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    tagger = learn_tagger(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(docs, tagger).count() == find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (159, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{k: 10 for k in range(10, 61)}, **{k: 3 for k in [3, *range(100, 160)]}}


def test_embedding_links_equal_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(40, 48))
    near = np.concatenate([base + r.normal(size=base.shape) * s for s in (0, 0.1, 0.2, 0.3, 0.4)])
    rows = [(k, [float(x) for x in v], int(k % 40 % 3)) for k, v in enumerate(near)]
    odd = [(900, None, 1), (901, [0.0] * 48, 1), (902, [None] + [1.0] * 47, 1), (903, [float("nan")] * 48, 1), (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    got = {r["vec_id"]: r for r in dedup_embeddings(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & np.equal.outer(*[np.arange(200) % 40 % 3] * 2)
    component = smallest_reachable(range(200), lambda a, b: close[a, b])
    assert {k: (got[k]["n_links"], got[k]["component_id"]) for k in range(200)} == {k: (close[k].sum() - 1, component[k]) for k in range(200)}
    assert all((got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True) for k, _, _ in odd)


def test_mix_meets_targets(spark):
    r = random.Random(1)
    docs = [(k, " ".join(words(r.randrange(0, 200), k)) if k % 50 else None, None, r.choice(["a", "b", "b", "b", "b", None])) for k in range(900)]
    mixed = mix_sources(spark.createDataFrame(docs, DOCS).withColumn("rank", F.lit("mine"))).cache()
    rows = mixed.collect()
    assert len(rows) == 900 and {r["rank"] for r in rows} == {"mine"} and max(r["copies"] for r in rows) <= 2
    by = {s: [r for r in rows if r["source"] == s] for s in ("a", "b", None)}
    size = {s: sum(r["size"] for r in x) for s, x in by.items()}
    weight, limit, left = {"a": 3, "b": 1, None: 2}, {s: 2 * n for s, n in size.items()}, 1.5 * sum(size.values())
    target = {}
    while len(target) < 3:  # hand out by weight, stopping at the limits
        rest = [s for s in weight if s not in target]
        level = (left - sum(target.values())) / sum(weight[s] for s in rest)
        full = [s for s in rest if level * weight[s] > limit[s]]
        target |= {s: limit[s] for s in full} if full else {s: level * weight[s] for s in rest}
    for s, x in by.items():
        assert x[0]["target"] == pytest.approx(target[s]) and x[0]["source_size"] == size[s]
        assert sum(r["size"] * r["copies"] for r in x) == pytest.approx(target[s], rel=0.02)
    assert repeat_copies(mixed).count() == sum(r["copies"] for r in rows)


def test_shards_are_even_and_gapless_even_for_one_hot_key(spark):
    docs = [(7 if k % 3 else k, "x" * (k % 90), None, None) for k in range(6000)] + [(None, None, None, None)]
    rows = shard_by_bytes(spark.createDataFrame(docs, DOCS), shards=8).collect()
    shards = {s: list(g) for s, g in itertools.groupby(sorted(rows, key=lambda r: (r["shard"], r["slot"])), lambda r: r["shard"])}
    assert sorted(shards) == list(range(8)) and len(rows) == len(docs)
    assert all([r["slot"] for r in g] == list(range(len(g))) for g in shards.values())
    sizes = [sum(r["size"] for r in g) for g in shards.values()]
    assert max(sizes) < 1.06 * min(sizes)


def test_leaks_tolerate_replaced_words(spark):
    item, short = words(30, 77, 9999), ["just", "five", "words", "right", "here"]
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = [" ".join(words(50, 1) + item + words(50, 2)), "A, " + ", ".join(changed).upper(), " ".join(words(90, 3)), " ".join(item[:8]), None, "", " ".join(short)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id bigint, text string")
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    for block in (1_000_000, 20):
        got = {r["doc_id"]: [(x["item_id"], x["word"]) for x in r["leaks"]] for r in find_leaks(docs, bench, block_words=block).collect()}
        assert got == {0: [(1, 50)], 1: [(1, 2)], 2: [], 3: [], 4: [], 5: [], 6: [(2, 0)]}


def test_every_overlap_matches_a_mask():
    """Longer overlaps than these hold a shorter one that meets the conditions: of two halves with 12 equal words or more, one does."""
    for replaced in range(6):
        for n in range(max(12, 4 * replaced + 1) + replaced, 24 + replaced):
            places = np.array(list(itertools.combinations(range(1, n - 1), replaced)), np.int64)
            same = (1 << n) - 1 - (1 << places).sum(axis=1)
            hit = np.zeros(len(same), bool)
            for mask in MASKS:
                bits = sum(1 << k for k in mask)
                for at in range(n - mask[-1]):
                    hit |= same >> at & bits == bits
            assert hit.all()


@pytest.mark.parametrize("n_words,most", [(16, 3), (17, 3), (20, 3)])
def test_leaks_are_found_wherever_words_are_replaced(spark, n_words, most):
    item = words(n_words, 78, 9999)
    # More than 80 % of the words are equal in some run of 12 or more equal words, or in none.
    places = [p for n in range(most + 1) for p in itertools.combinations(range(n_words), n)]
    texts = [" ".join(["before"] * 5 + ["other" if k in p else w for k, w in enumerate(item)] + ["after"] * 5) for p in places]

    def leaks(p):
        runs = ((b - a, b - a - sum(a <= k < b for k in p)) for a in range(n_words) for b in range(a + 12, n_words + 1))
        return any(same >= 12 and 10 * same > 8 * n for n, same in runs)

    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    got = find_leaks(spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS), bench).collect()
    assert {r["doc_id"]: bool(r["leaks"]) for r in got} == {k: leaks(p) for k, p in enumerate(places)}


def test_license_places(spark):
    texts = ["MIT License, mit-license; the MIT Licence", "CC BY cc by", "limit license", "GNU General Publik License", None, "the apache\nlicense"]
    rows = scan_licenses(spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in rows] == [
        (7, 2, 0, 2, "mit", "mit"), (4, 2, 0, 2, "cc-by", "cc-by"), (2, 0, None, None, "", ""), (4, 0, None, None, "", "gpl"), (0, 0, None, None, "", ""), (3, 1, 1, 1, "apache", "apache"),
    ]
    assert [m["edits"] for m in rows[0]["matches"]] == [0, 0, 1] and 0.9 < rows[3]["score"] < 1


def test_license_names_within_longer_words(spark):
    texts = ["Apache licenses", "two Apache Licensed works", "GNU General Public Licenses", "Apache licensees", "limit license", "an emit license"]
    rows = scan_licenses(spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [(r["labels"], r["n_base"], [(m["word"], m["n_words"], m["edits"]) for m in r["matches"]]) for r in rows] == [
        ("apache", 0, [(0, 2, 1)]), ("apache", 0, [(1, 2, 1)]), ("gpl", 0, [(0, 4, 1)]), ("", 0, []), ("", 0, []), ("mit", 0, [(1, 2, 1)]),
    ]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies, of course.</div>
    <div id=content><h2>Heading</h2><p>First &amp; long paragraph,   with commas, and <a href=y>a link</a>, and more text to read.<p>Second one, which is long as well, and has no end tag
    <ul><li>item</li></ul></div><div class=comments><p>Nice, very nice, I like it, really.</p></div><form>Send</form><script>var x = "<p>no</p>";</script><footer>&copy; me</footer>"""
    assert main_text(page) == "Heading\nFirst & long paragraph, with commas, and a link, and more text to read.\nSecond one, which is long as well, and has no end tag\nitem"
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""
    assert main_text("<article><p>short</article><p>after") == "short"


def test_main_text_holds_all_parts_of_an_article():
    menu = "<ul><li><a href=x>Home page</a><li><a href=y>All news</a></ul>"
    long, short = "many words, and more of them, " * 150 + "end", "few words, but they count"
    assert main_text(f"<main>{menu}<h1>Headline</h1><article><p>{long}</article></main><p>after") == f"Headline\n{long}"
    assert main_text(f"{menu}<div><article>{long}</article>{menu}<article>{short}</article></div><p>after") == f"{long}\n{short}"
    assert main_text(f"{menu}<div><div>{long}</div><div>{short}</div></div>") == f"{long}\n{short}"
    apart = f"<div><h1>Headline</h1></div><div><div><p>{long}</div></div><div>{menu * 3}<div><p>{short}</div></div>"
    assert main_text(apart) == f"Headline\n{long}\n{short}"


def test_elements_around_the_article_are_kept():
    article = "<h1>Headline</h1><p>Words of an article, and some more of them, up to the end.</p>"
    text = "Headline\nWords of an article, and some more of them, up to the end."
    aside = "<div class=sidebar>Popular, new, and more of the same kind</div><form>Your name, please</form><p class=no-comments>None yet</p>"
    for opened, closed in (("<div class='content with-sidebar'>", "</div>"), ("<div class='page no-sidebar'>", "</div>"), ("<form action=x>", "</form>"), ("<form><div class=has-menu>", "</div></form>")):
        assert main_text(f"<body>{opened}{article * 3}{aside}{closed}<footer>us</footer>") == "\n".join([text] * 3)
    assert main_text("<nav>only</nav><div class=cookie-notice>We use cookies</div>") == ""


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = ["http://A.Example.NET/en/1", "https://example.net/de/1", "http://badexample.net/en/", "http://x.org/fr/2?q", "no url", None, "http://example.com", "http://x.net#top", "http://new.example.com/en/5"]
    urls += [f"http://s{k}.example.net/en/{k}" for k in range(30)]
    rows = {r["url"]: r for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert len(rows) == len(urls)
    got = [(rows[u]["host"], rows[u]["path"], rows[u]["rule"]) for u in urls[:8]]
    assert got == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/1", "net/"), ("badexample.net", "/en/", "net/"), ("x.org", "/fr/2", "org/fr/"),
        ("", "", None), ("", "", None), ("example.com", "", None), ("x.net", "", None),
    ]
    assert rows[urls[8]]["verdict"] == "allow" and rows[urls[8]]["because"]


def test_languages_and_toxicity_are_learned(spark):
    r = random.Random(2)
    pools = {"aa": "lorem ipsum dolor amet sit".split(), "bb": "zwak kwik jax vox wiz".split()}
    rows, labels = [], []
    for k in range(400):
        lang = "aa" if k % 2 else "bb"
        text = [r.choice(pools[lang]) + r.choice(pools[lang]) for _ in range(40)]
        if k % 5 == 0:
            text[r.randrange(40)] = text[r.randrange(40)] = "badword"
        rows.append((k, " ".join(text), lang, None))
        labels.append((k, int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, DOCS)
    tagger = learn_tagger(docs.filter("doc_id < 300"), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    scored = {x["doc_id"]: x for x in score_toxicity(docs, tagger).collect()}
    assert all((scored[k]["score"] >= 0.3) == bool(y) for k, y in labels)
    assert all(rows[k][1].encode()[s["start"] : s["end"]] in (b"badword", b"badword badword") for k in scored for s in scored[k]["spans"])
    odd = spark.createDataFrame([(900, None, "aa", None), (901, "12 !", "aa", None)], DOCS)
    found = identify_languages(docs.unionAll(odd), learn_profiles(docs.filter("doc_id < 300"))).collect()
    assert all(x["lang_pred"] == ("und" if x["doc_id"] >= 900 else x["lang"]) for x in found)


def test_late_tokens_of_long_urls_count(spark):
    def segment(n):
        return "".join(chr(97 + n // 26**k % 26) for k in range(4))

    rows = [("http://a.com/" + "/".join(segment(20 * k + n) for n in range(14)) + ("/casino" if k % 2 else "/school"), "block" if k % 2 else "allow") for k in range(200)]
    rules = mine_rules(spark.createDataFrame(rows, "url string, label string"), min_support=0.3).collect()
    assert {"path:casino": "block", "path:school": "allow"}.items() <= {r["tokens"][0]: r["verdict"] for r in rules if len(r["tokens"]) == 1}.items()


def test_languages_of_rare_scripts_are_told_apart(spark):
    r = random.Random(6)
    scripts = {f"latin{k}": [chr(c) for c in range(97 + k, 117 + k)] + [chr(c) for c in range(0xC0 + 20 * k, 0xD4 + 20 * k)] for k in range(3)}
    scripts |= {"greek": [chr(c) for c in range(0x3B1, 0x3C9)], "hebrew": [chr(c) for c in range(0x5D0, 0x5EA)], "thai": [chr(c) for c in range(0xE01, 0xE2E)]}
    rows = []
    for k in range(600):
        lang = list(scripts)[k % 6]
        rows.append((k, " ".join("".join(r.choice(scripts[lang]) for _ in range(5)) for _ in range(60)), lang, None))
    docs = spark.createDataFrame(rows, DOCS)
    found = identify_languages(docs, learn_profiles(docs.filter("doc_id < 300"))).filter("doc_id >= 300").collect()
    assert all(x["lang_pred"] == x["lang"] for x in found if x["lang"] in ("greek", "hebrew", "thai"))
