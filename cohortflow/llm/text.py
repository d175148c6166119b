"""Vectorised reading of whole texts in Arrow batches: bytes, words, shingles and n-grams.

Everything works on the UTF-8 bytes of a batch at once, so a task spends its time in
numpy instead of a Python loop per character. Long texts are walked in blocks of bytes,
which bounds the working memory whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes that are walked at once.
BLOCK = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but ASCII white space.
NOT_WHITE = np.ones(256, bool)
NOT_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Words are runs of ASCII letters, digits and bytes of non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of splitmix64: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_CODES = seeded(256, 11)[LOWER]
_BASE = 0xD1342543DE82EF95
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    offsets, lo = text_bytes(batch.column(column))[1], 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


class Words(NamedTuple):
    """Words of a batch of texts; ``offsets[i]:offsets[i + 1]`` are those of text i.

    ``starts`` and ``ends`` count bytes of the batch, in which text i begins at ``texts[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray


def _cut(inside: np.ndarray, bounds: np.ndarray, lo: int, size: int, data: np.ndarray) -> int:
    """The end of a block that begins at ``lo`` and splits no word."""
    while lo + size < len(data):
        hi = lo + size
        texts = bounds[(bounds > lo) & (bounds <= hi)]
        for back in (min(4096, size), size):
            gaps = np.flatnonzero(~inside[data[hi - back:hi]])
            best = max([lo, *texts[-1:], *(hi - back + gaps[-1:] + 1)])
            if best > lo:
                return int(best)
        size *= 2
    return len(data)


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Finds every word (a run of bytes marked in ``inside``) and hashes it, A-Z as a-z."""
    hashes, starts, ends, lo = [], [], [], 0
    while lo < len(data):
        first, last = np.searchsorted(offsets, [lo, lo + BLOCK], "left")
        hi = _cut(inside, offsets[first:last + 1], lo, BLOCK, data)
        part = data[lo:hi]
        own = inside[part]
        edge = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, hi, "left")] - lo
        begin, end = own.copy(), own.copy()
        begin[1:] &= ~own[:-1]
        begin[edge] = own[edge]
        end[:-1] &= ~own[1:]
        end[edge - 1] = own[edge - 1]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
        up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + lo)
        ends.append(end + lo)
        lo = hi
    if not hashes:
        return Words(np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(len(offsets), np.int64), offsets)
    begin = np.concatenate(starts)
    return Words(np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, offsets), offsets)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each text, and each text's offsets in them.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    factors, n = seeded(width, 23) | np.uint64(1), len(words.hashes)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total[:n - i] += words.hashes[i:] * factors[i]
    first, last = words.offsets[:-1], words.offsets[1:]
    valid = np.ones(n, bool)
    for i in range(1, width):
        at = last - i
        valid[at[at >= first]] = False
    for text in np.flatnonzero((last > first) & (last - first < width)):
        a, b = first[text], last[text]
        valid[a] = True
        total[a] = (words.hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
    counts = np.concatenate([[0], np.cumsum(valid)])
    return mix(total[valid]), counts[words.offsets]


def following(codes: np.ndarray, offsets: np.ndarray, by: int) -> np.ndarray:
    """The code ``by`` places further on in the same text, 0 beyond its end."""
    out = np.zeros_like(codes)
    out[:max(len(codes) - by, 0)] = codes[by:]
    for i in range(1, by + 1):
        at = offsets[1:] - i
        out[at[at >= offsets[:-1]]] = 0
    return out


def pieces(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of positions: start, end, the texts with a part in the block, where each part starts."""
    for lo in range(0, int(offsets[-1]), size):
        hi = min(lo + size, int(offsets[-1]))
        first = int(np.searchsorted(offsets, lo, "right")) - 1
        last = int(np.searchsorted(offsets, hi, "left"))
        texts = np.arange(first, last)
        texts = texts[offsets[texts + 1] > offsets[texts]]
        yield lo, hi, texts, np.maximum(offsets[texts], lo) - lo


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums per text of one value per position."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out


def part_of(identifier: str, parts: int) -> Column:
    """A fixed part, 0 to ``parts`` - 1, for each identifier: crc32 of its decimal text."""
    return F.crc32(F.col(identifier).cast("string")) % parts


def bounded_labels(labels: DataFrame, column: str, most: int) -> DataFrame:
    """At most about ``most`` labelled rows of each class, chosen by a hash of the id, with weights.

    Columns: doc_id, label, weight (rows of the class that each chosen one stands for). The
    result is small whatever the size of ``labels``, so it may be broadcast.
    """
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(column).cast("int").alias("label"))
    rows = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(1.0)
    for label, n in rows.items():
        share = F.when(F.col("label") == label, F.lit(min(1.0, most / n))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.withColumn("weight", 1 / share).where(place < share)
