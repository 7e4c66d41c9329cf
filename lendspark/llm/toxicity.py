"""Toxic spans tagged by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.batches import add_text_columns
from lendspark.llm.samples import among_smallest
from lendspark.llm.words import Words, hash_words, mix

# Words are tagged in blocks, each read with some words of context before and after it. The
# influence of a word on the tags of others falls by a constant factor per word, so that of
# words beyond the context is lost.
BLOCK = 64
CONTEXT = 16
BLOCKS_AT_ONCE = 2048
# Bytes of the beginnings of words that are features beside the whole word: insults are inflected and compounded.
PREFIXES = (5, 7)
_BITS = 22


@dataclass
class SpanTagger:
    """``features`` holds sorted hashes of words and prefixes, ``weights`` what each says for the tag toxic.

    Others weigh nothing. ``moves[a, b]`` is the weight of tag ``b`` after ``a``, ``scale`` turns a document's
    expected toxic words into the log-odds of its label.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    scale: tuple[float, float] = (0.0, 1.0)

    @cached_property
    def _seen(self) -> np.ndarray:
        """A bit table that tells most unknown features without a search."""
        seen = np.zeros(1 << _BITS, bool)
        seen[self.features >> np.uint64(64 - _BITS)] = True
        return seen

    def word_scores(self, features: np.ndarray) -> np.ndarray:
        """Weight of the tag toxic for each word, given its features (kinds x words)."""
        scores = np.full(features.shape[1], self.bias)
        for kind in features:
            at = np.flatnonzero(self._seen[kind >> np.uint64(64 - _BITS)])
            place = np.searchsorted(self.features, kind[at])
            place[place == len(self.features)] = 0
            known = self.features[place] == kind[at] if len(self.features) else np.zeros(len(at), bool)
            scores[at[known]] += self.weights[place[known]]
        return scores


def word_features(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings, kinds x words."""
    return np.stack([words.hashes, *(words.prefixes(n) for n in PREFIXES)])


def _blocks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all blocks with their context, and which of them are the block's own.

    Returns positions (blocks x width, -1 where there is no word) and the mask of own words.
    """
    starts = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(bounds[:-1], bounds[1:])] or [np.empty(0, np.int64)]).astype(np.int64)
    rows = np.searchsorted(bounds, starts, side="right") - 1
    low, high = bounds[rows], bounds[rows + 1]
    place = starts[:, None] - CONTEXT + np.arange(BLOCK + 2 * CONTEXT)
    real = (place >= low[:, None]) & (place < high[:, None])
    own = real & (place >= starts[:, None]) & (place < starts[:, None] + BLOCK)
    return np.where(real, place, -1), own


def marginals(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of words at once.

    ``scores`` are log-weights of the tag toxic against clean, ``real`` tells words
    from padding, which stands only at the ends. Returns P(toxic) per word and
    P(tag a then tag b) summed over neighbours, as 2 x 2.
    """
    n, width = scores.shape
    weight = np.exp(np.clip(scores, -30, 30))
    step = np.exp(moves)
    forward = np.ones((width, n, 2))
    backward = np.ones((width, n, 2))
    for t in range(width):
        now = forward[t]
        if t:
            moved = forward[t - 1] @ step
            now[:] = np.where((real[:, t] & real[:, t - 1])[:, None], moved, 1.0)
        now[:, 1] *= np.where(real[:, t], weight[:, t], 1.0)
        now /= now.sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        ahead = backward[t + 1] * np.stack([np.ones(n), weight[:, t + 1]], axis=1)
        back = ahead @ step.T
        backward[t] = np.where((real[:, t] & real[:, t + 1])[:, None], back / back.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    toxic = (both[:, :, 1] / both.sum(axis=2)).T * real
    ahead = backward[1:] * np.stack([np.ones((width - 1, n)), weight.T[1:]], axis=2)
    pairs = forward[:-1, :, :, None] * step * ahead[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return toxic, (pairs * (real[:, 1:] & real[:, :-1]).T[:, :, None, None]).sum(axis=(0, 1))


def _telling(features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features seen in at least three contexts, and which of them mark toxic documents.

    A context is the word before, so copies of one document count about once. A
    feature marks if nearly all its contexts are toxic and there are so many that
    chance would not bring about one such feature among all of them.
    """
    in_toxic = np.repeat(toxic, np.diff(bounds))
    before = np.append(np.zeros(1, np.uint64), features[0, :-1])
    known, marks = [], []
    for kind in features:
        _, first = np.unique(mix(kind + before * np.uint64(3)), return_index=True)
        values, ids = np.unique(kind[first], return_inverse=True)
        n, hits = np.bincount(ids), np.bincount(ids, in_toxic[first])
        values, n, hits = values[n >= 3], n[n >= 3], hits[n >= 3]
        usual, share = in_toxic[first].mean(), hits / n
        with np.errstate(divide="ignore", invalid="ignore"):
            clean = np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - usual)), 0)
            surprise = n * (np.where(share > 0, share * np.log(share / usual), 0) + clean)
        known.append(values)
        marks.append((share > 0.5 + 0.5 * usual) & (surprise > np.log(20 * max(1, len(n)))))
    known, marks = np.concatenate(known), np.concatenate(marks)
    order = np.argsort(known)
    return known[order], marks[order]


def _train(features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rounds: int, penalty: float) -> SpanTagger:
    """Fits the tagger on the word features of labelled documents.

    Documents are labelled, words are not. In toxic documents, words with a
    feature that marks such documents are labelled toxic, all others clean. The
    field then learns by gradient steps on the likelihood of the tags.
    """
    known, marks = _telling(features, bounds, toxic)
    size = len(known)
    ids = np.searchsorted(known, features)
    ids[ids == size] = 0
    ids[known[ids] != features] = size
    tags = np.append(np.append(marks, False)[ids].any(axis=0) & np.repeat(toxic > 0, np.diff(bounds)), False)
    ids = np.append(ids, np.full((len(ids), 1), size), axis=1)  # a place for padding, at -1
    place, own = _blocks(bounds)
    # Blocks without toxic words are alike; about as many of them as of the others, and 300, show what is clean.
    has = (tags[place] & own).any(axis=1)
    clean = np.flatnonzero(~has)
    place = place[np.concatenate([np.flatnonzero(has), clean[:: len(clean) // (int(has.sum()) + 300) + 1]])]
    real = place >= 0
    goal = (tags[place] & real).astype(float)
    both = real[:, 1:] & real[:, :-1]
    moves_goal = np.array([[((goal[:, :-1] == a) & (goal[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
    now = ids[:, place]

    weights = np.zeros(size + 1 + 1 + 4)  # features, others, bias, moves
    weights[size + 1] = -3.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        scores = weights[now].sum(axis=0) + weights[size + 1]
        expected, moved = marginals(scores, real, weights[size + 2 :].reshape(2, 2))
        error = (expected - goal) * real
        slope = np.bincount(now.ravel(), np.broadcast_to(error, now.shape).ravel(), size + 1)
        slope = np.concatenate([slope, [error.sum()], (moved - moves_goal).ravel()]) + penalty * weights
        slope[size] = 0  # unknown features weigh nothing
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    telling = np.abs(weights[:size]) > 0.1
    return SpanTagger(known[telling], weights[:size][telling], float(weights[size + 1]), weights[size + 2 :].reshape(2, 2))


def toxic_words(features: np.ndarray, bounds: np.ndarray, tagger: SpanTagger) -> np.ndarray:
    """P(toxic) of each word of consecutive documents."""
    place, own = _blocks(bounds)
    scores, out = np.append(tagger.word_scores(features), 0.0), np.zeros(features.shape[1])
    for k in range(0, len(place), BLOCKS_AT_ONCE):
        at, mine = place[k : k + BLOCKS_AT_ONCE], own[k : k + BLOCKS_AT_ONCE]
        out[at[mine]] = marginals(scores[at], at >= 0, tagger.moves)[0][mine]
    return out


def _expected(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Expected number of toxic words of each document.

    Words with a chance under one in ten don't count; in long clean texts they would add up.
    """
    return np.diff(np.concatenate(([0.0], np.cumsum(np.where(chances < 0.1, 0.0, chances))))[bounds])


def _packed_features(texts: pa.Array) -> list[pa.Array]:
    words = hash_words(texts, "alphanumeric")
    features = word_features(words)
    return [pa.array([features[:, a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.binary())]


def _nothing_toxic() -> SpanTagger:
    """The tagger to which every word is clean."""
    return SpanTagger(np.empty(0, np.uint64), np.empty(0), -10.0, np.zeros((2, 2)), (-4.0, 6.0))


def _fit(arrays: Sequence[np.ndarray], toxic: np.ndarray, rounds: int, penalty: float) -> SpanTagger:
    """The tagger for documents with these word features and labels, with the scale of its scores."""
    bounds = np.concatenate(([0], np.cumsum([a.shape[1] for a in arrays]))).astype(np.int64)
    features = np.concatenate(arrays, axis=1)
    if not toxic.any() or not features.size:
        return _nothing_toxic()
    tagger = _train(features, bounds, toxic, rounds, penalty)
    # Newton steps for the odds of the document label given log(1 + expected toxic words).
    x = np.log1p(_expected(toxic_words(features, bounds, tagger), bounds))
    design, scale = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ scale))
        slope = design.T @ (p - toxic) + 0.1 * scale
        scale = scale - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    tagger.scale = (float(scale[0]), float(scale[1]))
    return tagger


def learn_tagger(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, rounds: int = 40, penalty: float = 0.02, text: str = "text", key: str = "doc_id"
) -> SpanTagger:
    """Fits the tagger on at most ``max_docs`` labelled documents, chosen by a hash of the key.

    Rows with a null label are left out. Without toxic documents every word is clean.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select(key, F.col("toxic").cast("int").alias("_toxic"))
    place = F.xxhash64(F.col(key).cast("string"))
    chosen = known.filter(among_smallest(place, max_docs, F.lit(known.count()))).orderBy(place, key).limit(max_docs)
    sample = add_text_columns(docs.select(key, text).join(chosen, key), text, "features binary", _packed_features, keep=[key, "_toxic"])

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, arrays = [], []
        for batch in batches:
            toxic += batch.column("_toxic").to_pylist()
            arrays += [np.frombuffer(f.as_buffer(), np.uint64).reshape(1 + len(PREFIXES), -1) for f in batch.column("features")]
        if arrays:
            tagger = _fit(arrays, np.array(toxic, np.float64), rounds, penalty)
            row = {"features": tagger.features.tobytes(), "weights": tagger.weights.tobytes(), "bias": tagger.bias}
            yield pa.RecordBatch.from_pylist([row | {"moves": tagger.moves.ravel().tolist(), "scale": list(tagger.scale)}])

    # One task fits the bounded sample, in a fixed order, so that a repeated run learns the same.
    rows = sample.repartition(1).sortWithinPartitions(key, "features").select("_toxic", "features")
    found = rows.mapInArrow(fit, "features binary, weights binary, bias double, moves array<double>, scale array<double>").first()
    if found is None:
        return _nothing_toxic()
    features, weights = np.frombuffer(found["features"], np.uint64), np.frombuffer(found["weights"], np.float64)
    return SpanTagger(features, weights, found["bias"], np.array(found["moves"]).reshape(2, 2), tuple(found["scale"]))


def score_toxicity(docs: DataFrame, tagger: SpanTagger, text: str = "text", span_at: float = 0.5, keep: Sequence[str] | None = None, names: tuple[str, str] = ("score", "spans")) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``spans``, the byte ranges of toxic words in the UTF-8 text.

    Whole texts are tagged. The score is the chance that the document is
    labelled toxic, from its expected number of toxic words; texts without
    words, null ones included, get the score of no toxic word. Neighbouring words
    whose chance is at least ``span_at`` make one span. ``names`` are those of the
    added columns; others that bear them are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        tagger, words = shared.value, hash_words(texts, "alphanumeric")
        bounds = words.bounds.astype(np.int64)
        chances = toxic_words(word_features(words), bounds, tagger)
        odds = tagger.scale[0] + tagger.scale[1] * np.log1p(np.maximum(_expected(chances, bounds), 0))
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        last = -2
        for k in np.flatnonzero(chances >= span_at).tolist():
            row = int(np.searchsorted(bounds, k, side="right")) - 1
            start, end = (int(x - words.rows[row]) for x in (words.starts[k], words.ends[k]))
            if k == last + 1 and spans[row]:
                spans[row][-1]["end"] = end
            else:
                spans[row].append({"start": start, "end": end})
            last = k
        return [pa.array(1 / (1 + np.exp(-odds)), pa.float64()), pa.array(spans, pa.list_(span))]

    return add_text_columns(docs, text, f"{names[0]} double, {names[1]} array<struct<start: bigint, end: bigint>>", compute, keep)
