"""Scores documents by their nearest labelled examples under exact TF-IDF cosine.

Insults are few words in long texts, and their endings vary. So the terms are beginnings of
words and whole short words, one term for each power of two that their count in the text reaches,
and those count that toxic examples have many times as often as others. Examples with equal
vectors are one entry with their votes added up. An inverted index keeps
the entries of each term in blocks with the largest weight of each block, so that blocks that
can't hold a nearer example are skipped; the search is exact all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortflow.llm.text import ALNUM, LOWER, bounded_labels, mix, part_of, text_bytes
from cohortflow.sources.tables import read_table

#: Labelled documents of each class that the index is built from, at most.
EXAMPLES = 10_000
#: Bytes of the beginnings of words that are terms, 8 at most. Shorter words are terms as a whole.
LENGTHS = range(4, 9)
#: Counts that make a term of their own are 1, 2, 4 and 8.
LEVELS = 4
#: Terms must be this many times as frequent in toxic examples.
LIFT = 8.0
#: Leading bits of a term's code by which most others are told apart.
SIEVE_BITS = 20
#: Votes of the nearest examples are counted until they reach this weight.
NEIGHBOURS = 15
#: Entries in a block of the index.
BLOCK = 64
#: Weight of the overall share of toxic examples beside the votes.
PRIOR = 0.5


class Index(NamedTuple):
    terms: np.ndarray
    rarity: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    votes: np.ndarray
    toxic: np.ndarray
    example: np.ndarray
    share: float
    share_without_terms: float


def _terms(data: np.ndarray, offsets: np.ndarray, sieve: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every term of the texts, without repeats; the lowest bits tell the count.

    Terms whose first ``SIEVE_BITS`` bits aren't marked in ``sieve`` are left out.
    """
    inside = ALNUM[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    begin[edge] = inside[edge]
    begin = np.flatnonzero(begin)
    text = np.searchsorted(offsets, begin, "right") - 1
    left = offsets[text + 1] - begin
    padded = np.concatenate([np.where(inside, LOWER[data], 0), np.zeros(8, np.uint8)])
    word, open_ = np.zeros(len(begin), np.uint64), np.ones(len(begin), bool)
    texts, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

    def note(chosen: np.ndarray) -> None:
        code, own = mix(word[chosen]), text[chosen]
        if sieve is not None:
            seen = sieve[code >> np.uint64(64 - SIEVE_BITS)]
            code, own = code[seen], own[seen]
        texts.append(own)
        codes.append(code)

    for i in range(8):
        letter = padded[begin + i]
        open_ &= (letter > 0) & (i < left)
        word |= np.where(open_, letter, 0).astype(np.uint64) << np.uint64(56 - 8 * i)
        if i + 1 == LENGTHS.start:
            note(~open_)
        if i + 1 in LENGTHS:
            note(open_)
    text, code = np.concatenate(texts), np.concatenate(codes) & ~np.uint64(LEVELS - 1)
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(code, prepend=np.uint64(1)) != 0))
    count = np.diff(first, append=len(text))
    reached = [first[count >= 1 << level] for level in range(LEVELS)]
    return (np.concatenate([text[f] for f in reached]),
            np.concatenate([code[f] | np.uint64(level) for level, f in enumerate(reached)]))


def _in_parts(column: pa.Array, sieve: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of a few hundred texts at a time, which bounds the memory."""
    data, offsets = text_bytes(column)
    for a in range(0, len(column), 256):
        own = offsets[a:a + 257]
        text, code = _terms(data[own[0]:own[-1]], own - own[0], sieve)
        yield text + a, code


def _vectors(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place among ``terms`` of every term of the texts that is in ``terms``, in order."""
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[terms >> np.uint64(64 - SIEVE_BITS)] = True
    keys = [np.zeros(0, np.int64)]
    for text, code in _in_parts(column, sieve) if len(terms) else ():
        place = np.minimum(np.searchsorted(terms, code), len(terms) - 1)
        real = terms[place] == code
        keys.append(np.sort(text[real] * len(terms) + place[real]))
    return np.divmod(np.concatenate(keys), max(len(terms), 1))


def _count_terms(examples: DataFrame) -> DataFrame:
    """Per term, the numbers of toxic and other examples that have it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for text, code in _in_parts(batch.column(0)):
                terms, where = np.unique(code, return_inverse=True)
                counts = [np.bincount(where[toxic[text] == k], minlength=len(terms)) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, counts)],
                                                  ["term", "toxic", "other"])

    counted = examples.select("text", "label").mapInArrow(work, "term long, toxic long, other long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def build_index(labelled: DataFrame) -> Index:
    """The index over labelled documents: columns text, doc_id, label (0 or 1) and weight.

    The rows must be few, as ``bounded_labels`` makes them. Without toxic or without other
    examples there are no terms, and every text gets the share of toxic examples.
    """
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    sure = F.col("toxic") - 2 * F.sqrt("toxic")  # two deviations below what was seen, so that chance doesn't make terms
    share = sure / (toxic + 1), (F.col("other") + 0.5) / (other + 1)
    strong = _count_terms(labelled).where(share[0] >= LIFT * share[1])
    chosen = strong.toArrow() if toxic and other else None
    terms = chosen["term"].to_numpy().view(np.uint64) if chosen else np.zeros(0, np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    spread = (chosen["toxic"].to_numpy() + chosen["other"].to_numpy())[order] if chosen else np.zeros(0)
    rarity = np.log((toxic + other + 1) / (spread + 1)) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, place = _vectors(batch.column(0), terms)
            lengths = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(place))],
                ["doc_id", "label", "weight", "place"])

    entries = labelled.select("text", "doc_id", "label", "weight").mapInArrow(
        work, "doc_id long, label int, weight double, place array<bigint>").groupBy("place").agg(
        F.sum("weight").alias("votes"), F.sum(F.col("weight") * F.col("label")).alias("toxic"),
        F.min("doc_id").alias("example")).orderBy("example").toPandas()
    votes, toxic_votes = entries["votes"].to_numpy(float), entries["toxic"].to_numpy(float)
    empty = entries["place"].map(len).to_numpy() == 0
    rate = toxic_votes.sum() / max(votes.sum(), 1)
    plain = (toxic_votes[empty].sum() + PRIOR * rate) / (votes[empty].sum() + PRIOR)
    full = entries[~empty]
    rows = np.repeat(np.arange(len(full)), full["place"].map(len))
    places = np.concatenate([np.zeros(0, np.int64), *full["place"]])
    weights = _weights(rows, places, rarity, len(full))
    postings, by_term = [], np.argsort(places, kind="stable")
    edges = np.searchsorted(places[by_term], np.arange(len(terms) + 1))
    for term in range(len(terms)):
        own = by_term[edges[term]:edges[term + 1]]
        starts = np.flatnonzero(np.diff(rows[own] // BLOCK, prepend=-1))
        best = np.maximum.reduceat(weights[own], starts) if len(starts) else np.zeros(0)
        postings.append((rows[own], weights[own], rows[own][starts] // BLOCK, best))
    return Index(terms, rarity, postings, votes[~empty], toxic_votes[~empty], full["example"].to_numpy(), rate, plain)


def _weights(rows: np.ndarray, places: np.ndarray, rarity: np.ndarray, count: int) -> np.ndarray:
    """TF-IDF weights of vectors of length 1."""
    if not len(places):
        return np.zeros(0)
    return rarity[places] / np.sqrt(np.bincount(rows, rarity[places]**2, count))[rows]


def nearest(index: Index, places: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries with the largest cosines, nearest first, until their votes reach ``NEIGHBOURS``."""
    blocks = len(index.votes) // BLOCK + 1
    bound = np.zeros(blocks)
    for place, weight in zip(places, weights, strict=True):
        bound[index.postings[place][2]] += weight * index.postings[place][3]
    order, at, step = np.argsort(-bound, kind="stable"), 0, 8
    rows, scores = np.zeros(0, np.int64), np.zeros(0)
    while at < blocks and bound[order[at]] > 0:
        enough = np.searchsorted(np.cumsum(index.votes[rows]), NEIGHBOURS)
        if enough < len(rows) and scores[enough] >= bound[order[at]]:
            break
        chosen = np.zeros(blocks, bool)
        chosen[order[at:at + step]] = True
        sums = np.zeros(len(index.votes))
        for place, weight in zip(places, weights, strict=True):
            entries, own, _, _ = index.postings[place]
            inside = chosen[entries // BLOCK]
            sums[entries[inside]] += weight * own[inside]
        new = np.flatnonzero(sums)
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, sums[new]])
        best = np.lexsort((rows, -scores))
        rows, scores = rows[best], scores[best]
        at, step = at + step, step * 2
    last = np.searchsorted(np.cumsum(index.votes[rows]), NEIGHBOURS)
    return rows[:last + 1], scores[:last + 1]


def rate(index: Index, column: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
    """The score of each text and the examples that speak for it, nearest first."""
    text, place = _vectors(column, index.terms)
    weights = _weights(text, place, index.rarity, len(column))
    scores, evidence = np.full(len(column), index.share_without_terms), [[]] * len(column)
    known: dict[bytes, tuple[float, list[int]]] = {}
    edges = np.searchsorted(text, np.arange(len(column) + 1))
    for i in np.flatnonzero(np.diff(edges)).tolist():
        own = slice(edges[i], edges[i + 1])
        key = place[own].tobytes()
        if key not in known:
            rows, near = nearest(index, place[own], weights[own])
            votes = near**2 * np.minimum(index.votes[rows], NEIGHBOURS)
            toxic = (votes * index.toxic[rows] / index.votes[rows]).sum()
            known[key] = (float((toxic + PRIOR * index.share) / (votes.sum() + PRIOR)), index.example[rows[:5]].tolist())
        scores[i], evidence[i] = known[key]
    return scores, evidence


def index_of(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> Index:
    """The index over at most ``most`` documents of each class of ``labels.toxic``."""
    chosen = F.broadcast(bounded_labels(labels, "toxic", most))
    return build_index(docs.select("doc_id", "text").join(chosen, "doc_id"))


def score_toxicity(docs: DataFrame, index: Index) -> DataFrame:
    """Columns doc_id, score (0 to 1) and evidence (doc_ids of the nearest examples).

    Texts without any term, null and empty ones among them, have no neighbours; their score is
    the share of toxic documents among examples without terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = rate(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                                              ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, score double, evidence array<bigint>")


def drop_toxic(docs: DataFrame, index: Index, limit: float = 0.5) -> DataFrame:
    """The documents that score under ``limit``, with all their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rate(shared.value, batch.column("text"))[0] < limit))

    return docs.mapInArrow(work, docs.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, index_of(docs, labels.where(part_of("doc_id", 5) != 0)))
    return scored.select("doc_id", (part_of("doc_id", 5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "evidence")
