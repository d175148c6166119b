"""Code lengths of documents under prediction by partial matching.

The model is a trie of byte contexts: how often each byte follows the up to ``ORDER`` bytes
before it. A byte that was never seen after the longest context costs an escape and is looked
for after the next shorter one, where the bytes that the longer context has seen are excluded.
Counts come from all training documents, and none is left out. Since they are fixed while
documents are scored, the cost of a byte depends only on its context. The trie is never in one
place: each task builds the branches for its share of the last ``SHARED`` + 1 bytes of context.

Beside it stands the score of a plain word model with exact counts. Documents are dealt into
batches of bounded size. Each batch asks once for each of its distinct words and contexts, so a
frequent one has one row per batch and not one per document, and no task holds more than a
batch's answers. Texts are never shuffled: the task that asks for a batch stores its texts in a
file, and the task that gets the answers reads them there.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortflow.llm.files import create_file, open_file
from cohortflow.llm.text import LOWER, NOT_WHITE, byte_slices, part_of, split_words, text_bytes
from cohortflow.session import new_run_dir, shuffle_partitions
from cohortflow.sources.tables import read_table

#: Bytes of context.
ORDER = 5
#: Contexts of up to so many bytes are known to all tasks; there are at most 256 ** SHARED.
SHARED = 2
#: Bytes in context that one task looks at, about.
BRANCHES = 1_000_000
#: Bytes that UTF-8 never has stand before and after each text.
START, END = 0xFE, 0xFF
SYMBOLS = 255
#: Positions that are looked up at once.
BLOCK = 1 << 19
#: Bytes of text in a batch of documents.
BATCH_BYTES = 1 << 25
#: Bytes of text that are worked on at once; it bounds the memory.
SLICE_BYTES = 1 << 21

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case with ORDER marks before and one behind each, and their new offsets."""
    new = offsets + np.arange(len(offsets)) * (ORDER + 1)
    inside = np.ones(new[-1], bool)
    for i in range(ORDER):
        inside[new[:-1] + i] = False
    inside[new[1:] - 1] = False
    out = np.full(new[-1], START, np.uint8)
    out[new[1:] - 1] = END
    out[inside] = LOWER[data]
    return out, new


def _grams(framed: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Each byte of a block with the ORDER bytes before it in one number; marks before texts give 0."""
    part = framed[max(lo - ORDER, 0):hi].astype(np.uint64)
    part = np.concatenate([np.zeros(max(ORDER - lo, 0), np.uint64), part])
    out = part[ORDER:].copy()
    for i in range(1, ORDER + 1):
        out |= part[ORDER - i:len(part) - i] << np.uint64(8 * i)
    out[framed[lo:hi] == START] = 0
    return out


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Table:
    """Finds the place of 64-bit keys in an array by open addressing."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(int(len(keys) * 2).bit_length(), 4)
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys, self.places = np.full(1 << bits, _EMPTY), np.full(1 << bits, -1, np.int32)
        left = np.arange(len(keys))
        slot = (keys * _FACTOR >> self.shift).astype(np.int64)
        while len(left):
            free = self.keys[slot] == _EMPTY
            _, first = np.unique(np.where(free, slot, -1), return_index=True)
            first = first[free[first]]
            self.keys[slot[first]], self.places[slot[first]] = keys[left[first]], left[first]
            rest = np.ones(len(left), bool)
            rest[first] = False
            left, slot = left[rest], slot[rest]
            slot = np.where(self.keys[slot] == _EMPTY, slot, (slot + 1) & self.mask)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 if it isn't there."""
        slot = (keys * _FACTOR >> self.shift).astype(np.int64)
        seen = self.keys[slot]
        out = self.places[slot]
        left = np.flatnonzero((seen != keys) & (seen != _EMPTY))
        out[left], slot = -1, slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            seen = self.keys[slot]
            hit = seen == keys[left]
            out[left[hit]] = self.places[slot[hit]]
            going = ~hit & (seen != _EMPTY)
            left, slot = left[going], slot[going]
        return out


class Level(NamedTuple):
    """Contexts of one length; logarithms to base 10. ``next`` fields hold one order lower, after an escape."""

    grams: Table
    count: np.ndarray
    contexts: Table
    total: np.ndarray
    escape: np.ndarray
    next_total: np.ndarray
    next_escape: np.ndarray


def _log(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1e-300))


def build(grams: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> list[Level]:
    """Branches of the trie, longest contexts first.

    ``grams`` are bytes with ORDER bytes of context, all there are for some last SHARED + 1 bytes
    of context; ``shared`` are all bytes with SHARED bytes of context.
    """
    known = []
    for order in range(ORDER, -1, -1):
        if order == SHARED:
            grams, counts = shared
        grams, counts = _merge(grams & np.uint64((1 << 8 * (order + 1)) - 1), counts)
        contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
        total = np.add.reduceat(counts, first) if len(first) else counts
        known.append((grams, counts, contexts, first, total, np.diff(first, append=len(grams))))
    levels = []
    for at, (grams, counts, contexts, first, total, kinds) in enumerate(known):
        if at < ORDER and len(grams):
            lower, n, below, _, all_, all_kinds = known[at + 1]
            bits = 8 * (ORDER - at)
            seen = np.add.reduceat(n[np.searchsorted(lower, grams & np.uint64((1 << bits) - 1))], first)
            place = np.searchsorted(below, contexts & np.uint64((1 << bits - 8) - 1))
            left, left_kinds = all_[place] - seen, all_kinds[place] - kinds
        else:  # nothing but the bytes never seen anywhere is left
            left, left_kinds = np.zeros(len(total)), np.maximum(SYMBOLS - kinds, 1)
        levels.append(Level(Table(grams), _log(counts), Table(contexts), _log(total + kinds), _log(kinds) - _log(total + kinds),
                            _log(left + left_kinds), np.where(left_kinds > 0, _log(left_kinds) - _log(left + left_kinds), 0.0)))
    return levels


def costs(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """The log10 probability of the last byte of each gram after the bytes before it."""
    out = np.zeros(len(grams))
    left = np.arange(len(grams))
    carried = np.zeros((2, len(grams)))
    after = np.zeros(len(grams), bool)
    for at, level in enumerate(levels):
        bits = 8 * (len(levels) - at)
        own = grams if at == 0 else grams & np.uint64((1 << bits) - 1)
        hit, context = level.grams.find(own), level.contexts.find(own >> np.uint64(8))
        total = np.where(after, carried[0], level.total[context]) if len(level.total) else carried[0]
        found = hit >= 0
        out[left[found]] += level.count[hit[found]] - total[found]
        miss, known = ~found, context >= 0
        escape = np.where(after, carried[1], level.escape[context]) if len(level.escape) else carried[1]
        out[left[miss & known]] += escape[miss & known]
        left, grams, context, after = left[miss], grams[miss], context[miss], known[miss]
        carried = np.stack([level.next_total[context], level.next_escape[context]]) if len(level.total) else carried[:, miss]
    out[left] -= np.where(after, carried[0], np.log10(SYMBOLS))
    return out


def _branch_costs(batches: Iterator[pa.RecordBatch], shared: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The cost of every byte in context, of those that only texts to be scored have too."""
    held = list(batches)
    if not held:
        return
    grams, counts = (np.concatenate([rows.column(c).to_numpy() for rows in held]) for c in ("key", "n"))
    seen = counts > 0
    levels = build(grams[seen].view(np.uint64), counts[seen], shared)
    for lo in range(0, len(grams), BLOCK):
        own = grams[lo:lo + BLOCK]
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(costs(levels, own.view(np.uint64)))], ["key", "value"])


def _gram_costs(grams: DataFrame) -> DataFrame:
    """Columns key and value, the log10 probability of each byte in context, from their counts ``n``."""
    spark = grams.sparkSession
    short = grams.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("key")).agg(
        F.sum("n").alias("n")).toArrow()
    shared = spark.sparkContext.broadcast((short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()))
    parts = max(shuffle_partitions(spark), -(-grams.count() // BRANCHES))
    branch = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHARED + 1)) - 1)
    return grams.repartition(parts, branch).mapInArrow(lambda batches: _branch_costs(batches, shared.value), "key long, value double")


def _score_texts(table: Table, value: np.ndarray, column: pa.Array) -> np.ndarray:
    """The log10 probability of each text, its end included."""
    framed, offsets = _framed(*text_bytes(column))
    out, at = np.zeros(len(column)), offsets[:-1]
    for lo in range(0, len(framed), BLOCK):
        hi = min(lo + BLOCK, len(framed))
        grams = _grams(framed, lo, hi)
        cost = np.where(grams > 0, value[table.find(grams)], 0.0)
        first, last = np.searchsorted(at, lo, "right") - 1, np.searchsorted(at, hi, "left")
        out[first:last] += np.add.reduceat(cost, np.maximum(at[first:last], lo) - lo)
    return out


#: Set in the keys of words. The end of a text is the word 1.
_WORD = np.uint64(1 << 63)
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, sums double, score double"


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of the documents, and the number of the batch of about ``BATCH_BYTES`` that each belongs to."""
    done = 0
    for rows in batches:
        for part in byte_slices(rows, rows.schema.get_field_index("text"), min(SLICE_BYTES, BATCH_BYTES)):
            yield done // BATCH_BYTES, part
            done += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and bytes in context of all texts, and how often each occurs."""
    hashes = split_words(*text_bytes(column), NOT_WHITE).hashes | _WORD
    framed, _ = _framed(*text_bytes(column))
    found = [np.unique(hashes, return_counts=True), (np.array([_WORD | np.uint64(1)]), np.array([len(column)]))]
    found += [np.unique(_grams(framed, lo, min(lo + BLOCK, len(framed))), return_counts=True) for lo in range(0, len(framed), BLOCK)]
    keys, counts = (np.concatenate(c) for c in zip(*found, strict=True))
    return keys[keys > 0], counts[keys > 0]


def _ask(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Stores each batch of documents and asks for its distinct keys, with how often each occurs in training texts."""
    for _, group in itertools.groupby(_dealt(batches), itemgetter(0)):
        name, store = uuid.uuid4().int >> 65, None
        keys, counts, found = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        with create_file(folder, str(name)) as raw:
            for _, rows in group:
                store = store or pa.ipc.new_stream(raw, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
                store.write_batch(rows)
                held_out = rows.column("held_out")
                for texts, weight in ((rows.filter(pc.invert(held_out)), 1), (rows.filter(held_out), 0)):
                    if texts.num_rows:
                        some, n = _keys(texts.column("text"))
                        found.append((some, n * weight))
                if sum(len(some) for some, _ in found) > len(keys) // 2:
                    keys, counts = _merge(*(np.concatenate(c) for c in zip((keys, counts), *found, strict=True)))
                    found = []
            store.close()
        if found:
            keys, counts = _merge(*(np.concatenate(c) for c in zip((keys, counts), *found, strict=True)))
            found = []
        for lo in range(0, len(keys), 100_000):
            own = keys[lo:lo + 100_000].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), name)), pa.array(own), pa.array(counts[lo:lo + 100_000])],
                                             ["batch", "key", "n"])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Table, np.ndarray]]:
    """The name of each batch of documents, its keys and their values; one batch is held at a time."""
    def parts() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for rows in batches:
            names, keys, values = (rows.column(c).to_numpy() for c in ("batch", "key", "value"))
            edges = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), len(names)]
            for a, b in itertools.pairwise(edges):
                if b > a:
                    yield int(names[a]), keys[a:b], values[a:b]

    def joined(group: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> tuple[Table, np.ndarray]:
        _, keys, values = zip(*group, strict=True)
        return Table(np.concatenate(keys).view(np.uint64)), np.concatenate(values)

    for name, group in itertools.groupby(parts(), itemgetter(0)):
        yield name, *joined(group)


def _score(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Scores the stored texts of each batch of documents whose answers are there."""
    for name, table, value in _answers(batches):
        end = value[table.find(np.array([_WORD | np.uint64(1)]))]
        with open_file(f"{folder}/{name}") as raw, pa.ipc.open_stream(raw) as store:
            for texts in store:
                words = split_words(*text_bytes(texts.column("text")), NOT_WHITE)
                n = np.diff(words.offsets)
                own = value[table.find(words.hashes | _WORD)]
                text = np.repeat(np.arange(len(n)), n)  # a word that was seen in training has a value over 0
                yield pa.RecordBatch.from_arrays(
                    [texts.column("doc_id"), texts.column("held_out"), pa.array(n + 1),
                     pa.array(np.bincount(text, own > 0, len(n)).astype(np.int64) + (end > 0)),
                     pa.array(np.bincount(text, own, len(n)) + end), pa.array(_score_texts(table, value, texts.column("text")))],
                    _SCORES.replace(",", "").split()[::2])
        del table, value


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Trains on the rows that aren't ``held_out`` and scores all of them.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (of them in training),
    train_tokens, base_score (log10 probability under the word counts), score (that under the
    trie). A null text is empty and has its end alone. Case of A-Z doesn't matter.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "code_lengths")
    texts = f"{folder}/texts"

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BATCH_BYTES))  # fuller batches repeat fewer keys
    asked = stored("asked", docs.coalesce(tasks).mapInArrow(lambda batches: _ask(batches, texts), "batch long, key long, n long"))
    counts = stored("counts", asked.groupBy("key").agg(F.sum("n").alias("n")))
    words, grams = counts.where("key < 0"), counts.where("key > 0")
    total = words.agg(F.count_if(F.col("n") > 0).alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    values = words.select("key", F.log10(F.col("n") + 0.5).alias("value")).union(_gram_costs(grams))
    answers = asked.select("batch", "key").join(values, "key")
    rows = answers.repartition(shuffle_partitions(spark), "batch").sortWithinPartitions("batch")
    rows = rows.mapInArrow(lambda batches: _score(batches, texts), _SCORES)
    below = float(np.log10(total["n"] + 0.5 * (total["v"] + 1)))
    return rows.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"),
                       (F.col("sums") - F.col("n_tokens") * below).alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    return score_documents(read_table(spark, data_dir, "documents"), part_of("doc_id", 5) == 1)
