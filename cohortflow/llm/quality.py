"""Scores the quality of documents with a generalised additive model.

The score is a sum of lookup tables, one for each feature of the text and one for each of a
few pairs of features, under a logistic link. Shallow trees fit the tables by boosting in
cycles: each tree sees one feature (or pair) only and adds a small correction to its table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortflow.llm.text import NOT_WHITE, bounded_labels, part_of, split_words, text_bytes
from cohortflow.sources.tables import read_table

#: Labelled documents of each class that the model is fitted to, at most.
EXAMPLES = 10_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 120, 40, 0.15
#: Added to the curvature in every leaf, so that small leaves stay near 0.
SHRINK = 5.0

FEATURES = ["bytes", "words", "word_length", "distinct_words", "upper", "digits", "signs", "bars", "marks", "non_ascii",
            "lines", "repeats", "letters"]


class Model(NamedTuple):
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]
    base: float


def _marked(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters)).astype(np.float64)


_KINDS = np.stack([
    _marked(bytes(range(65, 91))), _marked(b"0123456789"), _marked(b"#$%&*+<=>@^_~{}[]\\/"), _marked(b"|"), _marked(b"!?"),
    (np.arange(256) >= 0x80).astype(float), _marked(b"\n"), _marked(bytes([*range(65, 91), *range(97, 123), *range(128, 256)])),
], 1)


def features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null and empty texts are all 0."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets, NOT_WHITE)
    out = np.zeros((len(column), len(FEATURES)))
    size, n = np.diff(offsets), np.diff(words.offsets)
    for i in np.flatnonzero(size):
        own = np.sort(words.hashes[words.offsets[i]:words.offsets[i + 1]])
        follow = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        upper, digits, signs, bars, marks, wide, lines, letters = np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256) @ _KINDS
        count, total = max(n[i], 1), size[i]
        distinct = 1 + np.count_nonzero(own[1:] != own[:-1])
        out[i] = (np.log(total), np.log(count), total / count, distinct / count, upper / max(letters, 1), digits / total,
                  signs / count, bars / count, marks / count, wide / total, lines / count,
                  np.count_nonzero(follow[1:] == follow[:-1]) / count, letters / total)
    return out


def _value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step function over bins with at most ``leaves`` levels, from sums of slope and curvature."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-9, None)
        for k, (a, b) in enumerate(parts):
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            total_g, total_h = g[a:b].sum(), h[a:b].sum()
            gain = _value(left_g, left_h) + _value(total_g - left_g, total_h - left_h) - _value(total_g, total_h)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (k, a + 1 + int(gain.argmax())))
        if best[1] is None:
            break
        k, cut = best[1]
        parts[k:k + 1] = [(parts[k][0], cut), (cut, parts[k][1])]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + SHRINK)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the first feature once and the second once on either side, with its gain."""
    best = (-1.0, np.zeros(g.shape))
    for cut in range(1, len(g)):
        out, gain = np.zeros(g.shape), -_value(g.sum(), h.sum())
        for side in (slice(0, cut), slice(cut, None)):
            own_g, own_h = g[side].sum(0), h[side].sum(0)
            step = _tree(own_g, own_h, 2)
            out[side] = step
            gain += (step * step * (own_h + SHRINK / len(own_h))).sum()
        if gain > best[0]:
            best = (gain, out)
    return best


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Model:
    """Fits the tables to features, labels and weights."""
    share = np.average(y, weights=weight) if len(y) else 0.5
    base = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    weight = weight / weight.mean() if len(y) else weight
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T, strict=True)]
    tables, total = [np.zeros(len(e) + 1) for e in edges], np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weight * (y - p), weight * p * (1 - p)

    for _ in range(ROUNDS if len(y) else 0):
        for own, table in zip(bins, tables, strict=True):
            g, h = slopes()
            step = RATE * _tree(np.bincount(own, g, len(table)), np.bincount(own, h, len(table)))
            table += step
            total += step[own]
    pair_edges = [e[np.linspace(0, len(e) - 1, min(len(e), PAIR_BINS - 1)).astype(int)] if len(e) else e for e in edges]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, x.T, strict=True)]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(coarse[i] * PAIR_BINS + coarse[j], values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    g, h = slopes()
    ranked = sorted(itertools.combinations(range(x.shape[1]), 2), key=lambda p: -_pair_tree(grid(*p, g), grid(*p, h))[0])
    pairs = ranked[:PAIRS] if len(y) else []
    pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(pairs, pair_tables, strict=True):
            g, h = slopes()
            step = RATE * _pair_tree(grid(i, j, g), grid(i, j, h))[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return Model(edges, tables, pairs, pair_edges, pair_tables, base)


def apply(model: Model, x: np.ndarray) -> np.ndarray:
    """The score of each row of features, 0 to 1."""
    total = np.full(len(x), model.base)
    for column, edges, table in zip(x.T, model.edges, model.tables, strict=True):
        total += table[np.searchsorted(edges, column, "right")]
    for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[np.searchsorted(model.pair_edges[i], x[:, i], "right"), np.searchsorted(model.pair_edges[j], x[:, j], "right")]
    return 1 / (1 + np.exp(-total))


def learn(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> Model:
    """Fits a model to at most ``most`` documents of each class of ``labels.quality``.

    Without labels every text scores 0.5. Only the features of the chosen rows reach the Spark
    driver.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0))), pa.list_(pa.float64())), *batch.columns[1:]],
                                              ["x", "doc_id", "label", "weight"])

    chosen = docs.select("text", "doc_id").join(F.broadcast(bounded_labels(labels, "quality", most)), "doc_id")
    rows = chosen.select("text", "doc_id", "label", "weight").mapInArrow(
        work, "x array<double>, doc_id long, label int, weight double").orderBy("doc_id", "x").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["label"].to_numpy(float), rows["weight"].to_numpy(float))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Columns doc_id and score, 0 to 1; null and empty texts are scored by their features, all 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(apply(shared.value, features(batch.column(1))))],
                                              ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs, learn(docs, labels.where(part_of("doc_id", 5) != 0)))
    return scored.select("doc_id", (part_of("doc_id", 5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
