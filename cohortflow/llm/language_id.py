"""Names the language of each document with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over n-grams of
letters tells the languages that have a 1 there from those that have a 0. The codeword with
the least weighted loss over all bits names the language, so one wrong bit is put right by
the others; a small lead over the second codeword marks the answer as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortflow.llm.text import following, part_of, pieces, text_bytes
from cohortflow.sources.tables import read_table

#: Three letters of six bits each.
GRAMS = 1 << 18
#: Bytes whose n-grams are counted at once.
COUNTED = 1 << 20
#: Added to every count of an n-gram.
SMOOTHING = 0.5
#: Answers below this score are ambiguous.
AMBIGUOUS = 0.4
UNKNOWN = "und"

#: a-z, whatever their case, are 1 to 26, bytes of non-ASCII characters 27 to 63, all else is 0.
_LETTERS = np.zeros(256, np.int32)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(1, 27)
_LETTERS[0x80:] = 27 + np.arange(128) % 37


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codebook(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of -1 and 1 for ``n`` languages, one row each.

    Up to six languages get every way to part them in two; more get random different ways,
    15 times as many as a plain binary number of the language would need.
    """
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 6:
        return np.array([(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest], np.int8).T
    draw, columns = np.random.default_rng(seed), set()
    while len(columns) < 15 * int(np.ceil(np.log2(n))):
        bits = draw.permutation(np.arange(n) % 2) * 2 - 1
        columns.add(tuple((bits * bits[0]).tolist()))
    return np.array(sorted(columns), np.int8).T


def _grams(data: np.ndarray, offsets: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """At each byte from ``lo`` to ``hi``, the number of the n-gram that begins there."""
    letters = _LETTERS[data[lo:hi + 2]]
    inside = np.clip(offsets[np.searchsorted(offsets, lo, "right") - 1:np.searchsorted(offsets, hi, "left") + 1] - lo, 0, len(letters))
    return ((letters << 12) | (following(letters, inside, 1) << 6) | following(letters, inside, 2))[:hi - lo]


def learn(labelled: DataFrame, smoothing: float = SMOOTHING) -> Model:
    """Fits the classifiers of all bits from the n-gram counts of every row with text and lang.

    Only one count per language and n-gram reaches the Spark driver, 2^18 for each language
    at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            names = batch.column(1).dictionary_encode()
            which, languages = names.indices.to_numpy(zero_copy_only=False), names.dictionary.to_pylist()
            for lo, hi, texts, starts in pieces(offsets, COUNTED):
                grams, own = _grams(data, offsets, lo, hi), np.repeat(which[texts], np.diff(np.append(starts, hi - lo)))
                for i in np.unique(which[texts]).tolist():
                    totals.setdefault(languages[i], np.zeros(GRAMS, np.int64))[:] += np.bincount(grams[own == i], minlength=GRAMS)
        for name, own in totals.items():
            full = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full), pa.string()), pa.array(full),
                                              pa.array(own[full])], ["lang", "gram", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((len(languages), GRAMS))
    place = np.searchsorted(languages, table["lang"].to_numpy()) if languages else []
    counts[place, table["gram"].to_numpy()] = table["n"].to_numpy()
    counts[:, 0] = 0  # no letters
    share = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * GRAMS)
    code = codebook(len(languages))
    sides = [(share[code[:, b] > 0].mean(0), share[code[:, b] < 0].mean(0) if (code[:, b] < 0).any() else share.mean(0))
             for b in range(code.shape[1])] if languages else []
    weights = np.array([np.log(a / b) for a, b in sides], np.float32).T.reshape(GRAMS, -1)
    weights[0] = 0
    trust = np.array([((a - b) * np.log(a / b)).sum() for a, b in sides])  # how far the sides lie apart
    return Model(languages, code, weights, trust / (trust.max(initial=0) or 1))


def decide(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and the score of each text; ``und`` and 0 for null and texts without letters."""
    data, offsets = text_bytes(column)
    sums, letters = np.zeros((len(column), len(model.trust))), np.zeros(len(column))
    for lo, hi, texts, starts in pieces(offsets):
        grams = _grams(data, offsets, lo, hi)
        sums[texts] += np.add.reduceat(model.weights[grams], starts, axis=0)
        letters[texts] += np.add.reduceat(grams > 0, starts, dtype=np.int64)
    has = letters > 0
    for i in np.flatnonzero(has):  # bytes beyond ASCII alone may be signs only
        part = data[offsets[i]:offsets[i + 1]]
        if not ((_LETTERS[part[:512]] > 0) & (part[:512] < 0x80)).any():
            has[i] = any(map(str.isalpha, part.tobytes().decode()))
    if not model.languages:
        return np.full(len(column), UNKNOWN, object), np.zeros(len(column))
    margin = 20 * sums / np.maximum(letters, 20)[:, None]
    loss = np.stack([(model.trust * np.logaddexp(0, -margin * word)).sum(1) for word in model.code], 1)
    odds = np.exp(loss.min(1, keepdims=True) - loss)
    names = np.array([*model.languages, UNKNOWN], object)
    return names[np.where(has, loss.argmin(1), len(model.languages))], np.where(has, 1 / odds.sum(1), 0.0)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Columns doc_id, lang_pred, score (0 to 1) and ambiguous, one row for each document.

    Null texts and those without letters get ``und`` and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = decide(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """The documents whose language can be told, with all their columns unchanged.

    Null texts, those without letters and ambiguous ones go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = decide(shared.value, batch.column("text"))
            yield batch.filter(pa.array((names != UNKNOWN) & (score >= AMBIGUOUS)))

    return docs.mapInArrow(work, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them and held out on the rest."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(part_of("doc_id", 4) != 2))
    return identify(docs, model).select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score",
                                        "ambiguous")
