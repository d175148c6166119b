"""SentencePiece encoding with seeded merge-dropout, and the decoding that restores every text.

A word is encoded by merging pairs of neighbouring pieces, the best merge first. With dropout,
a hash of the document, the place in it and the merge skips some merges for good, so a word falls
into different pieces each time it occurs, and into the same ones whenever a job is repeated.
Without dropout the ids are those of the SentencePiece library. Words of a batch are merged
side by side: all of one length form a matrix that loses a column with each merge.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.ppm import Table
from cohortflow.llm.text import byte_slices, mix, text_bytes
from cohortflow.sources.tables import read_table

#: Share of merges that are skipped.
DROPOUT = 0.1
#: Longer words are merged one by one.
LONG = 64
#: Bytes of texts that are encoded at once: more repeat fewer words, and need more memory.
SLICE = 2 << 20
#: Words that are searched for skipped merges at once.
BLOCK = 1 << 14
_NONE = np.int32(2**31 - 1)
_ALL = 2**64 - 1
_SPACE = "▁"


def _merge_code(start: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """A merge and its place in a word in one number."""
    return start.astype(np.uint64) << np.uint64(32) | rank.astype(np.uint64)


def _skipped(key: np.ndarray, code: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the words with these keys skip these merges."""
    return mix(key ^ code) < np.uint64(dropout * 2**63) * np.uint64(2)


def _mix_one(x: int) -> int:
    """``mix`` of a single number, without numpy's cost for each call."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _ALL
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _ALL
    return x ^ (x >> 31)


class Codec:
    """Encodes and decodes with the pieces of a BPE model of SentencePiece."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        plain = {p: i for i, p in enumerate(pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        self.decoded = [p.replace(_SPACE, " ").encode() if p in plain else b"" for p in pieces]
        for value, i in self.bytes.items():
            self.decoded[i] = bytes([value])
        self.character = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1 and piece != _SPACE:
                self.character[ord(piece)] = i
        self.character[0x20] = plain[_SPACE]
        best = sorted(plain.values(), key=lambda i: -model.get_score(i))
        self.rank, self.by_rank = np.zeros(n, np.int32), np.array(best, np.int32)
        self.rank[best] = np.arange(len(best))
        merges = {plain[p[:k]] << 32 | plain[p[k:]]: i for p, i in plain.items() for k in range(1, len(p))
                  if p[:k] in plain and p[k:] in plain}
        self.pairs = np.array(list(merges), np.uint64)
        self.merges = Table(self.pairs)
        self.merged = self.rank[np.array(list(merges.values()))]

    @functools.cached_property
    def rank_of(self) -> dict[int, int]:
        """The rank of each merge by its pair, for words that are merged one by one."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def _ranks(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
        """The rank of merging each pair, ``_NONE`` if the pair doesn't merge or is skipped."""
        place = self.merges.find(left.astype(np.int64).view(np.uint64) << np.uint64(32) | right.astype(np.int64).view(np.uint64))
        out = np.where((place >= 0) & (left >= 0) & (right >= 0), self.merged[place], _NONE).astype(np.int32)
        if dropout > 0:
            out[_skipped(key, _merge_code(start, out), dropout)] = _NONE
        return out

    def _agenda(self, symbols: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
        """Merges one long word with a heap of candidates."""
        pieces, after = symbols.tolist(), [*range(1, len(symbols)), -1]
        before, ranks, own, limit = [*range(-1, len(symbols) - 1)], self.rank_of, int(key), int(dropout * 2**63) * 2

        def offer(at: list[int]) -> None:
            for i in at:
                j = after[i]
                rank = ranks.get(pieces[i] << 32 | pieces[j]) if pieces[i] >= 0 and pieces[j] >= 0 else None
                if rank is not None and not _mix_one(own ^ (i << 32 | rank)) < limit:
                    heapq.heappush(heap, (rank, i, j, pieces[i], pieces[j]))

        heap: list[tuple[int, int, int, int, int]] = []
        offer(list(range(len(pieces) - 1)))
        gone = [False] * len(pieces)
        while heap:
            rank, i, j, left, right = heapq.heappop(heap)
            if gone[i] or gone[j] or after[i] != j or pieces[i] != left or pieces[j] != right:
                continue
            pieces[i], gone[j], after[i] = int(self.by_rank[rank]), True, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer([k for k in (before[i], i) if k >= 0 and after[k] >= 0])
        return np.array([p for p, g in zip(pieces, gone, strict=True) if not g], np.int32)

    def _together(self, symbols: np.ndarray, key: np.ndarray, dropout: float,
                  tried: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges words of equal length; yields rows and their final pieces.

        Without dropout, ``tried`` gets the rows and codes of all merges that came into question.
        """
        rows, width = np.arange(len(symbols)), symbols.shape[1]
        start = np.broadcast_to(np.arange(width), symbols.shape)
        spread = np.repeat(key, max(width - 1, 0))
        ranks = self._ranks(symbols[:, :-1].ravel(), symbols[:, 1:].ravel(), start[:, :-1].ravel(), spread, dropout).reshape(
            len(symbols), width - 1)
        if not dropout:
            i, j = np.nonzero(ranks != _NONE)
            tried.append((i, _merge_code(j, ranks[i, j])))
        while symbols.shape[1] > 1 and len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            more = best != _NONE
            if not more.all():
                yield rows[~more], symbols[~more]
                rows, symbols, start, ranks, at, best, key = (a[more] for a in (rows, symbols, start, ranks, at, best, key))
            line = np.arange(len(rows))
            symbols[line, at] = self.by_rank[best]
            keep = np.ones(symbols.shape, bool)
            keep[line, at + 1] = False
            width = symbols.shape[1] - 1
            symbols, start = symbols[keep].reshape(len(rows), width), start[keep].reshape(len(rows), width)
            keep = np.ones(ranks.shape, bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(rows), width - 1)
            for shift in (-1, 0):
                own = (at + shift >= 0) & (at + shift < width - 1)
                i, j = line[own], at[own] + shift
                new = ranks[i, j] = self._ranks(symbols[i, j], symbols[i, j + 1], start[i, j], key[own], dropout)
                if not dropout:
                    real = new != _NONE
                    tried.append((rows[i[real]], _merge_code(start[i, j][real], new[real])))
        if len(rows):
            yield rows, symbols

    def _words(self, words: list[str], key: np.ndarray,
               dropout: float) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Ids of all words, where each word's ids begin, and the merges tried without dropout."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.character[points]
        symbols = np.where(symbols < 0, -1 - points.astype(np.int32), symbols)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes) - sizes
        done: list[tuple[np.ndarray, np.ndarray]] = []
        tried: list[tuple[np.ndarray, np.ndarray]] = []
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            if size > LONG:
                done += [(own[k:k + 1], self._agenda(symbols[first[i]:first[i] + size], key[i], dropout)[None])
                         for k, i in enumerate(own)]
            elif size:
                matrix = symbols[first[own][:, None] + np.arange(size)]
                merges: list[tuple[np.ndarray, np.ndarray]] = []
                done += [(own[rows], ids) for rows, ids in self._together(matrix, key[own], dropout, merges)]
                tried += [(own[rows], codes) for rows, codes in merges]
        counts = np.zeros(len(words), np.int64)
        for rows, ids in done:
            counts[rows] = ids.shape[1]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.zeros(offsets[-1], np.int64)
        for rows, ids in done:
            out[offsets[rows][:, None] + np.arange(ids.shape[1])] = ids
        unknown = np.flatnonzero(out < 0)
        if len(unknown):  # characters without a piece become bytes
            codes = [[self.bytes[b] for b in chr(-1 - i).encode()] for i in out[unknown].tolist()]
            room = np.ones(len(out), np.int64)
            room[unknown] = [len(c) for c in codes]
            place = np.concatenate([[0], np.cumsum(room)])
            grown = np.repeat(out, room)
            grown[np.repeat(room > 1, room) | (grown < 0)] = [i for c in codes for i in c]
            out, offsets = grown, place[offsets]
        return out.astype(np.int32), offsets, tried

    def _changed(self, which: np.ndarray, key: np.ndarray, tried: list[tuple[np.ndarray, np.ndarray]], n: int,
                 dropout: float) -> np.ndarray:
        """Whether a merge is skipped in each occurrence of the ``n`` distinct words."""
        word, codes = (np.concatenate(c) for c in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *tried, strict=True))
        codes, sizes = codes[np.argsort(word, kind="stable")], np.bincount(word, minlength=n)
        first, out = np.cumsum(sizes) - sizes, np.zeros(len(which), bool)
        for lo in range(0, len(which), BLOCK):
            own = which[lo:lo + BLOCK]
            count = sizes[own]
            at = np.repeat(np.arange(len(own)), count)
            place = np.arange(len(at)) + np.repeat(first[own] - np.cumsum(count) + count, count)
            out[lo + at[_skipped(key[lo + at], codes[place], dropout)]] = True
        return out

    def encode(self, column: pa.Array, keys: np.ndarray, seed: int = 0, dropout: float = DROPOUT) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and each text's offsets in them; ``keys`` tells texts apart for dropout."""
        data, offsets = text_bytes(column)
        full = np.diff(offsets) > 0  # SentencePiece puts a space before each text
        new = np.concatenate([[0], np.cumsum(np.diff(offsets) + full)])
        spaced = np.ones(new[-1], bool)
        spaced[new[:-1][full]] = False
        text = np.full(new[-1], 0x20, np.uint8)
        text[spaced] = data
        cut = np.zeros(len(text) + 1, bool)
        cut[1:-1] = (text[1:] == 0x20) & (text[:-1] != 0x20)
        cut[new] = True
        cuts = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(text)).dictionary_encode()
        place = np.searchsorted(cuts, new)
        which, n = words.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(words.dictionary)
        strings = words.dictionary.to_pylist()
        if dropout > 0:  # long words are seldom repeated
            long = np.fromiter((len(w) > LONG for w in strings), bool, n)
            ids, starts, tried = self._words(["" if x else w for w, x in zip(strings, long, strict=True)], np.zeros(n, np.uint64), 0)
            own = mix(keys.astype(np.int64).view(np.uint64) ^ mix(np.array([seed], np.uint64)))
            counts = np.diff(place)
            key = mix(np.repeat(own, counts) + (np.arange(len(which)) - np.repeat(place[:-1], counts)).astype(np.uint64))
            changed = np.flatnonzero(self._changed(which, key, tried, n, dropout) | long[which])
            more, ends, _ = self._words([strings[i] for i in which[changed].tolist()], key[changed], dropout)
            which[changed] = n + np.arange(len(changed))
            ids, starts = np.concatenate([ids, more]), np.concatenate([starts, starts[-1] + ends[1:]])
        else:
            ids, starts, _ = self._words(strings, np.zeros(n, np.uint64), 0)
        sizes = np.diff(starts)[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.arange(total[-1]) + np.repeat(starts[which] - total[:-1], sizes)], total[place]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids."""
        return b"".join([self.decoded[i] for i in ids.tolist()])[1:].decode()


@functools.lru_cache(1)
def codec(model_file: str) -> Codec:
    """One codec for all tasks of a worker process."""
    return Codec(model_file)


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """Columns doc_id, n_pieces, ids and restored (whether decoding the ids gives the text again).

    A null or empty text has no ids, and a null one counts as restored.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for rows in byte_slices(batch, 1, SLICE):
                texts = rows.column(1)
                ids, offsets = own.encode(texts, rows.column(0).fill_null(-1).to_numpy(), seed, dropout)
                restored = [own.decode(ids[a:b]) == (text or "")
                            for a, b, text in zip(offsets[:-1], offsets[1:], texts.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(restored)],
                    ["doc_id", "n_pieces", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def piece_model(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def varied_document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in pieces with a tenth of the merges skipped, and the check that none lost text."""
    return encode_documents(read_table(spark, data_dir, "documents"), piece_model(tokenizer_dir))
