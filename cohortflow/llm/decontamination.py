"""Finds and removes passages of benchmark items in documents with a generalised suffix automaton.

The words of all items form one automaton whose states are classes of word sequences that
occur in the items. Streaming a document's words through it keeps the length of the longest
suffix that is also in an item; a length of ``window`` words or more is contamination, and so
is a whole item that is shorter than a window. Items are dealt into blocks of bounded size, and
tasks build and store an automaton for each. Documents pass all blocks without a shuffle, and a
worker process holds one automaton at a time.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortflow.llm.files import create, open_file
from cohortflow.llm.text import ALNUM, Words, split_words, text_bytes
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import read_table

#: Words of an item that must follow each other in a document.
WINDOW = 13
#: A document is contaminated if at least one in so many of its words is hit.
COVERAGE = 20
#: Bytes of item texts in one automaton; it bounds what a worker process holds.
BLOCK_BYTES = 8_000_000
#: Bytes of documents that pass an automaton before the next one is loaded.
CHUNK_BYTES = 1 << 25


#: Per text with a hit: which of its words are hit, and the items.
Hits = dict[int, tuple[np.ndarray, set[str]]]


class Automaton:
    """A generalised suffix automaton over word numbers, with the items of its long states."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int) -> None:
        self.window = window
        self.vocabulary = np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: list[set[str]] = [set()]
        self.whole: dict[int, set[str]] = {}
        self.shortest = window
        for name, hashes in items:
            self._add(name, np.searchsorted(self.vocabulary, hashes).tolist())
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True)
        for state in order:  # an occurrence of a sequence is one of each of its suffixes
            if self.length[self.link[state]] >= window:
                self.owners[self.link[state]] |= self.owners[state]

    def _state(self, length: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        self.owners.append(set())
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the sequence at ``state`` and ``word``, split off if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1)
        self.next[new] = dict(self.next[old])
        self.link[new], self.link[old] = self.link[old], new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _add(self, name: str | None, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                self.link[new] = self._split(state, word) if state >= 0 else 0
                last = new
            if name is not None:
                self.owners[last].add(name)
        if 0 < len(words) < self.window:
            self.whole.setdefault(last, set()).update([] if name is None else [name])
            self.shortest = min(self.shortest, len(words))

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside an occurring window, and the items with such windows."""
        state, length, spans, found, done = 0, 0, [], set(), set()
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            top, near = state, length
            while self.length[self.link[top]] >= self.window:
                top = self.link[top]
                near = self.length[top]
            if near >= self.window:
                spans.append((at + 1 - length, at + 1))
                if top not in done:
                    done.add(top)
                    found |= self.owners[top]
            while self.whole and top > 0:  # shorter items that end here
                if top in self.whole and self.length[top] <= near:
                    spans.append((at + 1 - self.length[top], at + 1))
                    found |= self.whole[top]
                top = self.link[top]
                near = self.length[top]
        return spans, found

    def scan(self, words: Words) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Per text with a hit: its number, which of its words are hit, the items.

        Only runs of words that all occur in items, and are as long as the shortest window,
        can hold a match, so only those go through the automaton.
        """
        if not len(self.vocabulary) or not len(words.hashes):
            return
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words.hashes
        edge = np.zeros(len(known) + 1, bool)
        edge[words.offsets] = True
        start = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
        stop = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = stop - start >= self.shortest
        hit, items, current = None, set(), -1
        for a, b in zip(start[long].tolist(), stop[long].tolist(), strict=True):
            spans, found = self.match(place[a:b].tolist())
            if spans:
                text = int(np.searchsorted(words.offsets, a, "right")) - 1
                if text != current:
                    if hit is not None:
                        yield current, hit, items
                    current, items = text, set()
                    hit = np.zeros(words.offsets[text + 1] - words.offsets[text], bool)
                for x, y in spans:
                    hit[a + x - words.offsets[text]:a + y - words.offsets[text]] = True
                items |= found
        if hit is not None:
            yield current, hit, items


def _store_automaton(items: pa.Table, window: int, folder: str) -> pa.Table:
    words = split_words(*text_bytes(items["text"]), ALNUM)
    parts = [(name, words.hashes[a:b]) for name, a, b in
             zip(items["name"].to_pylist(), words.offsets[:-1], words.offsets[1:], strict=True) if b > a]
    file, out = create(folder, "automaton")
    with out:
        pickle.dump(Automaton(parts, window), out)
    return pa.table({"file": [file]})


@functools.lru_cache(1)
def _load_automaton(file: str) -> Automaton:
    _load_automaton.cache_clear()  # the one before goes first
    with open_file(file) as source:
        return pickle.load(source)


def _automata(items: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Files of automata over all items with words, each over a bounded share of their text."""
    folder = new_run_dir(items.sparkSession, "automata")
    items = items.select(F.col("item_id").cast("string").alias("name"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    dealt = items.distinct().withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks)))
    files = dealt.groupBy("block").applyInArrow(lambda own: _store_automaton(own, window, folder), "file string")
    return sorted(r["file"] for r in files.collect())


def _scan(batches: Iterator[pa.RecordBatch], files: list[str]) -> Iterator[tuple[pa.RecordBatch, Words, Hits]]:
    """Every batch with its words and, per text with a hit, which words are hit and the items.

    If there are several automata, batches wait for others, so that each is loaded once for all.
    """
    def passed() -> list[tuple[pa.RecordBatch, Words, Hits]]:
        for file in files:
            automaton = _load_automaton(file)
            for _, words, hits in held:
                for text, hit, items in automaton.scan(words):
                    old = hits.get(text)
                    hits[text] = (hit | old[0], items | old[1]) if old else (hit, items)
        files.reverse()  # the last one is still there
        return held

    files, held, size = list(files), [], 0
    for batch in batches:
        held.append((batch, split_words(*text_bytes(batch.column("text")), ALNUM), {}))
        size += batch.nbytes
        if len(files) < 2 or size >= CHUNK_BYTES:
            yield from passed()
            held, size = [], 0
    if held:
        yield from passed()


def _without(text: str, words: Words, at: int, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between them."""
    data, first, origin = text.encode(), words.offsets[at], words.texts[at]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    out, kept = [], 0
    for a, b in edges.reshape(-1, 2):
        out.append(data[kept:words.starts[first + a] - origin])
        kept = words.ends[first + b - 1] - origin
    return b"".join([*out, data[kept:]]).decode()


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: int = COVERAGE,
                       block_bytes: int = BLOCK_BYTES, clean: bool = True) -> DataFrame:
    """Per document: words, hit words, items with occurring windows, and the text without the hits.

    ``docs`` has doc_id and text, ``items`` item_id and text. A null or empty text has no words
    and is clean. Items without words never match; repeated items count once; the hits of an
    item without an id count, but it is not listed. ``clean_text`` is the text itself where
    nothing is hit; without ``clean`` the column is left out.
    """
    automata = _automata(items, window, block_bytes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hits in _scan(batches, automata):
            n = np.diff(words.offsets)
            n_hit = np.zeros(len(n), np.int64)
            names: list[list[str]] = [[]] * len(n)
            for at, (hit, found) in hits.items():
                n_hit[at], names[at] = hit.sum(), sorted(found)
            columns = [batch.column(0), pa.array(n), pa.array(n_hit), pa.array(names, pa.list_(pa.string())),
                       pa.array((n_hit > 0) & (coverage * n_hit >= n))]
            if clean:
                texts = batch.column(1).to_pylist()
                for at, (hit, _) in hits.items():
                    texts[at] = _without(texts[at], words, at, hit)
                columns.append(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.split()[::2])

    schema = "doc_id long, n_words long, n_hit long, items array<string>, contaminated boolean"
    schema += ", clean_text string" if clean else ""
    return docs.select("doc_id", "text").mapInArrow(work, schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of the items' ids."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                               clean=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: int = COVERAGE) -> DataFrame:
    """The documents that are not contaminated, with all their columns unchanged."""
    automata = _automata(items, window, BLOCK_BYTES)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, hits in _scan(batches, automata):
            keep = np.ones(batch.num_rows, bool)
            for at, (hit, _) in hits.items():
                keep[at] = coverage * hit.sum() < len(hit)
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(work, docs.schema)
