"""Compresses vectors to one byte for each part, with exact distances and LAESA pivots.

Vectors of whole numbers are cut into equal parts, and every part is replaced by the nearest of
64 entries of a codebook of its own. The distances of a part to a few fixed pivots are computed
once and stored. In each round they differ from the entries' distances to the same pivots by at
most the distance between part and entry, so these differences say which entries to look at
first, and when no other entry can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortflow.llm.whole_vectors import matrix, whole_vectors
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, PIVOTS = 16, 64, 2, 4
#: Parts that are compared with a codebook at once.
BLOCK = 4096


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``x`` and ``y``."""
    return np.sqrt(((x[:, None] - y[None]) ** 2).sum(2).astype(np.float64))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far apart: each one is the farthest from those before it."""
    chosen, gap = [0], _distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower index, and its squared distance."""
    chosen, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    least = np.zeros((len(parts), len(entries)), np.float32)
    for own, other in zip(to_pivots.T, _distances(entries, pivots).astype(np.float32).T, strict=True):
        gap = np.abs(own[:, None] - other)
        gap -= (own[:, None] + other) * np.float32(1e-6)  # more than rounding can add
        np.maximum(least, gap, out=least)
    order = least.argsort(1)
    least = np.take_along_axis(least, order, 1).astype(np.float64) ** 2
    rows = np.arange(len(parts))
    for step in range(len(entries)):
        rows = rows[least[rows, step] <= best[rows]]
        if not len(rows):
            break
        entry = order[rows, step]
        exact = ((parts[rows] - entries[entry]) ** 2).sum(1)
        better = (exact < best[rows]) | ((exact == best[rows]) & (entry < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = exact[better], entry[better]
    return chosen, best


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Part, vector and component; a length that ``parts`` doesn't divide is filled up with zeros."""
    width = -(-vectors.shape[1] // parts)
    return np.pad(vectors, ((0, 0), (0, width * parts - vectors.shape[1]))).reshape(len(vectors), parts, width).swapaxes(0, 1)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                found = np.concatenate([_distances(x, p) for x, p in zip(_cut(matrix(rows["vector"]), len(pivots)), pivots, strict=True)], 1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]),
                                                 pa.array(found.reshape(-1).astype(np.float32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "to_pivots"])

    return vectors.mapInArrow(work, "vec_id long, label int, vector array<int>, to_pivots array<float>")


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    """Blocks of rows with their parts, the chosen entries and the squared distances, part by part."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            cut = _cut(matrix(rows["vector"]), len(codebooks))
            near = matrix(rows["to_pivots"], np.float32).reshape(len(rows), len(codebooks), -1).swapaxes(0, 1)
            found = [nearest_entries(*own) for own in zip(cut, near, codebooks, pivots, strict=True)]
            yield rows, cut, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _moved(stored: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of its parts, rounded down.

    Each task adds up its own parts, so the shuffle and the driver get as many numbers as the
    codebooks hold.
    """
    parts, entries, width = codebooks.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for _, cut, chosen, _ in _assigned(batches, codebooks, pivots):
            for part in range(parts):
                np.add.at(sums[part], chosen[part], cut[part])
                counts[part] += np.bincount(chosen[part], minlength=entries)
        used = np.flatnonzero(np.repeat(counts.reshape(-1), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1)[used]),
                                          pa.array(np.repeat(counts.reshape(-1), width)[used])], ["place", "total", "n"])

    out = codebooks.reshape(-1).copy()
    summed = stored.mapInArrow(work, "place long, total long, n long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    for row in summed.collect():
        out[row["place"]] = int(row["total"]) // row["n"]
    return out.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors (vec_id, label, code, error), and the codebooks (part, entry, component).

    ``vectors`` has vec_id, embedding and label; ``whole_vectors`` says which rows take part. The
    code has two hex digits for each part, so ``entries`` is at most 256, and the error is the sum of
    the squared distances. Codebooks start as the parts of the smallest vec_ids; rows that repeat
    a vec_id are all coded and start one entry. Without vectors there are no codes.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part: use 1 to 256 entries")
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector_codes")
    whole_vectors(vectors).select("vec_id", F.col("label").cast("int").alias("label"), "vector").write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    first = whole.groupBy("vec_id").agg(F.min("vector").alias("vector")).where("vec_id IS NOT NULL").orderBy("vec_id").limit(entries)
    start = [r["vector"] for r in first.collect()]
    if not start:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), np.zeros(
            (parts, 0, 0), np.int64)
    codebooks = _cut(np.array(start, np.int64), parts)
    pivots = np.stack([choose_pivots(own) for own in codebooks])
    _with_pivot_distances(whole, pivots).write.parquet(f"{folder}/pivots")
    stored = spark.read.parquet(f"{folder}/pivots")
    for _ in range(rounds):
        codebooks = _moved(stored, codebooks, pivots)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, chosen, squares in _assigned(batches, codebooks, pivots):
            texts = [own.tobytes().hex() for own in chosen.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], pa.array(texts), pa.array(squares.sum(0))],
                                             ["vec_id", "label", "code", "error"])

    stored.mapInArrow(code, "vec_id long, label int, code string, error long").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), codebooks


def restore(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The vectors that codes stand for, in whole numbers: vec_id and vector."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [list(bytes.fromhex(c)) for c in batch["code"].to_pylist()]
            found = [codebooks[np.arange(len(codebooks)), c].reshape(-1).tolist() for c in chosen]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.list_(pa.int64()))], ["vec_id", "vector"])

    return codes.select("vec_id", "code").mapInArrow(work, "vec_id long, vector array<long>")


def digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components by part, entry and place, in decimal with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of each vector, the error of all vectors with its label, and the codebooks' digest."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    folder = new_run_dir(spark, "label_errors")
    codes.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(folder)
    sums = spark.read.parquet(folder)  # its size is known, so Spark broadcasts it only if it is small
    return codes.join(sums.withColumnRenamed("label", "own"), F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
