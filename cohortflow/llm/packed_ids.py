"""Token ids in files of Simple-8b blocks.

A 64-bit word holds a selector in its upper 4 bits and 1 to 60 ids of equal width below. An
id wider than 60 bits is an escape: selector 0, and the id in a word of its own. Every block
of ``BLOCK`` ids begins with a new word whose place is stored, so all blocks are encoded and
decoded side by side with numpy.

A file is the mark ``S8B1`` followed by frames. A frame has five little-endian 64-bit
numbers, the lengths of the arrays that follow: document ids, ids per document, first word of
each block, words; the fifth is the number of ids.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortflow.llm.files import create, one_task_each, open_file, write_files
from cohortflow.llm.text import text_bytes
from cohortflow.session import new_run_dir, shuffle_partitions
from cohortflow.sources.tables import read_table

MARK = b"S8B1"
BLOCK = 4096
#: Ids per word for selectors 1 to 14; each has 60 // count bits.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = np.array([64, *60 // COUNTS[1:]])
#: Bit lengths of 16-bit numbers.
_BITS = np.frexp(np.arange(1 << 16))[1].astype(np.uint8)
#: Documents that are encoded at once and share a frame; it bounds the memory.
SLICE = 2500
#: New parts of texts that are handed to the tokenizer at once.
LEARNED = 20_000
#: Appended to every document.
END = 0


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of the ids and the first word of each block."""
    words, firsts, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for at in range(0, len(ids), 512 * BLOCK):
        some, own = _pack(ids[at:at + 512 * BLOCK])
        words.append(some)
        firsts.append(own + before)
        before += len(some)
    return np.concatenate(words), np.concatenate(firsts)


def _pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blocks = -(-len(ids) // BLOCK)
    room = np.zeros((blocks, BLOCK + 64), np.uint64)
    full = len(ids) // BLOCK
    room[:full, :BLOCK] = ids[:full * BLOCK].reshape(full, BLOCK)
    room[full:, :len(ids) - full * BLOCK] = ids[full * BLOCK:]
    flat = room.reshape(-1)
    if not len(ids) or ids.max() < 1 << 16:
        bits = _BITS[flat]
    else:
        bits = np.where(flat < 1 << 52, np.frexp(flat.astype(np.float64))[1], 52 + _BITS[flat >> np.uint64(52)]).astype(np.uint8)
    choice, most, reach = np.where(bits > 60, 0, 1).astype(np.uint8), bits.copy(), 1
    for selector in range(2, 15):
        for by in range(reach, COUNTS[selector]):
            np.maximum(most[:-by], bits[by:], out=most[:-by])
        reach = COUNTS[selector]
        choice[most <= WIDTHS[selector]] = selector
    begins = np.zeros(len(flat), bool)
    at = np.arange(blocks) * (BLOCK + 64)
    stop = at + np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    while len(at):
        begins[at] = True
        at = at + np.maximum(COUNTS[choice[at]], 1)
        at, stop = at[at < stop], stop[at < stop]
    begin = np.flatnonzero(begins)
    selectors = choice[begin]
    place = np.cumsum(1 + (selectors == 0)) - 1 - (selectors == 0)
    words = np.zeros(len(begin) + int((selectors == 0).sum()), np.uint64)
    words[place[selectors == 0] + 1] = flat[begin[selectors == 0]]
    for selector in np.unique(selectors[selectors > 0]).tolist():
        own = selectors == selector
        word = np.full(own.sum(), selector << 60, np.uint64)
        for i in range(COUNTS[selector]):
            word |= flat[begin[own] + i] << np.uint64(i * WIDTHS[selector])
        words[place[own]] = word
    return words, place[np.searchsorted(begin, np.arange(blocks) * (BLOCK + 64))]


def unpack(words: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """The ids of all blocks."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    escaped = np.concatenate([[False], selectors[:-1] == 0])[:len(words)]  # its upper bits are no selector, and not 0
    selectors[escaped] = 0
    counts = np.where(escaped, 1, COUNTS[selectors])
    before = np.concatenate([[0], np.cumsum(counts)])
    size = np.minimum(BLOCK, n - np.arange(len(firsts)) * BLOCK)
    shift = np.arange(len(firsts)) * BLOCK - before[firsts]
    place = before[:-1] + np.repeat(shift, np.diff(np.append(firsts, len(words))))
    end = np.repeat(np.arange(len(firsts)) * BLOCK + size, np.diff(np.append(firsts, len(words))))
    out = np.zeros(n, np.uint64)
    out[place[escaped]] = words[escaped]
    for selector in np.unique(selectors[selectors > 0]).tolist():
        own = selectors == selector
        word, to, last = words[own], place[own], end[own]
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for i in range(COUNTS[selector]):
            fits = to + i < last
            out[(to + i)[fits]] = ((word >> np.uint64(i * WIDTHS[selector])) & mask)[fits]
    return out


def _cuts(data: np.ndarray, offsets: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Where texts can be cut so that encoding the parts gives the ids of the whole.

    The tokenizer never joins what stands before a single space between two other characters
    with what stands after it, nor a letter with a sign that follows. Bytes that may belong to
    other white space of Unicode are left alone, and so are the texts in ``whole``, which are
    tokens of their own.
    """
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 2) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    unsure = (before >= 0x80) & ((data[at - 2] == 0xC2) | _WIDE[data[at - 3]]) | (after == 0xC2) | _WIDE[after]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _LETTER[data[:-1]] & _SIGN[data[1:]]
    cut[at] = ~(_WHITE[before] | _WHITE[after] | unsure)
    for token in whole:
        for found in re.finditer(re.escape(token), data):
            cut[found.start() + 1:found.end()] = False
    cut[offsets] = True
    return np.flatnonzero(cut)


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    marked = np.zeros(256, bool)
    for a, b in ranges:
        marked[a:b] = True
    return marked


_WHITE, _WIDE = _bytes((9, 14), (28, 33)), _bytes((0xE1, 0xE4))
_LETTER, _SIGN = _bytes((65, 91), (97, 123)), _bytes((33, 48), (58, 65), (91, 97), (123, 127))


class Encoder:
    """Encodes texts, each distinct part of them once, and remembers a bounded number of parts."""

    def __init__(self, tokenizer_file: str, most: int = 2_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.whole = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([], pa.large_string())
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, parts: pa.Array) -> None:
        ids, sizes = [self.ids], [np.diff(self.offsets)]
        for lo in range(0, len(parts), LEARNED):
            codes = [e.ids for e in self.tokenizer.encode_batch_fast(parts[lo:lo + LEARNED].to_pylist(), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, codes), np.int64, len(codes)))
            ids.append(np.fromiter(itertools.chain.from_iterable(codes), np.uint32, sizes[-1].sum()))
        self.ids, self.parts = np.concatenate(ids), pa.concat_arrays([self.parts, parts])
        self.offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``END``, and the number of ids of each text."""
        data, offsets = text_bytes(column)
        cuts = _cuts(data, offsets, self.whole)
        parts = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        if len(self.parts) + len(parts.dictionary) > self.most:
            self._forget()
        place = pc.fill_null(pc.index_in(parts.dictionary, self.parts), -1).to_numpy(zero_copy_only=False).copy()
        new = place < 0
        place[new] = len(self.parts) + np.arange(new.sum())
        self._learn(parts.dictionary.filter(pa.array(new)))
        place = place[parts.indices.to_numpy(zero_copy_only=False)]
        first, sizes = self.offsets[place], np.diff(self.offsets)[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = total[np.searchsorted(cuts, offsets[1:])]
        out = np.full(total[-1] + len(ends), END, np.uint32)
        kept = np.ones(len(out), bool)
        kept[ends + np.arange(len(ends))] = False
        out[kept] = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)]
        return out, np.diff(ends, prepend=0) + 1


@functools.lru_cache(1)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that they share what it remembers."""
    return Encoder(tokenizer_file)


def write_ids(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encodes all documents in ascending order of doc_id and returns the manifest of the files.

    A null text is empty, so it has the end id alone.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
        out, total = None, 0
        for batch in (b.slice(lo, SLICE) for b in batches for lo in range(0, b.num_rows, SLICE)):
            if out is None:
                first = batch.column(0)[0].as_py()
                file, out = create(folder, "ids.s8b")
                out.write(MARK)
            ids, sizes = encoder(tokenizer_file).encode(batch.column(1))
            words, firsts = pack(ids)
            arrays = [np.asarray(batch.column(0).fill_null(-1), "<i8"), sizes.astype("<i8"), firsts.astype("<i8"),
                      words.astype("<u8")]
            out.write(np.array([*map(len, arrays), len(ids)], "<i8").tobytes())
            for array in arrays:
                out.write(array.tobytes())
            total += len(ids)
        if out is not None:
            out.close()
            yield file, first, total

    parts = shuffle_partitions(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return write_files(ordered, folder, write)


def read_frames(file: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, ids per document and all ids, frame by frame."""
    with open_file(file) as source:
        if source.read(4) != MARK:
            raise ValueError(f"{file} holds no packed ids")
        while head := source.read(40):
            *sizes, n = np.frombuffer(head, "<i8").tolist()
            docs, lengths, firsts, words = (np.frombuffer(source.read(8 * size), kind)
                                            for size, kind in zip(sizes, ("<i8", "<i8", "<i8", "<u8"), strict=True))
            yield docs, lengths, unpack(words, firsts, n)


def read_ids(manifest: DataFrame, ids: bool = True) -> DataFrame:
    """Per document: doc_id, start among all ids, n_tokens, ids_crc32 and, if asked for, its ids."""
    placed = manifest.withColumn("start", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for docs, lengths, values in read_frames(file):
                    offsets = np.concatenate([[0], np.cumsum(lengths)])
                    values = values.astype("<u4")
                    sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                    columns = [pa.array(docs), pa.array(start + offsets[:-1]), pa.array(lengths), pa.array(sums, pa.int64())]
                    if ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int64))))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.split()[::2])
                    start += int(offsets[-1])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<bigint>" if ids else "")
    return one_task_each(placed).select("file", "start").mapInArrow(work, schema)


def packed_document_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of every document to packed files and reads them back."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "packed_ids")
    return read_ids(write_ids(read_table(spark, data_dir, "documents"), file, folder), ids=False)
