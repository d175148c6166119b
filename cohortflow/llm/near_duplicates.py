"""Groups near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each SetSketch register keeps the truncated,
exponentially spaced rank of the least hash in the set; sets with a high Jaccard similarity
agree in many registers. Bands of registers bring documents that may be similar together,
the joint likelihood of two sketches estimates their similarity, and pairs that may reach
the limit are verified on the full sets.

Large groups are never spelled out as pairs. Documents with equal sets are one document from
the start. The others that share bands form blocks of bounded size; inside a block, only
documents outside its largest known group are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortflow.llm.text import NOT_WHITE, byte_slices, mix, seeded, shingles, split_words, text_bytes
from cohortflow.session import new_run_dir, use_configured_checkpoint_dir
from cohortflow.sources.tables import read_table

#: Percent of the union of two sets that they must share.
SIMILARITY = 80
#: At 80 percent, 42 bands of 6 registers miss one pair in 300,000.
BANDS, ROWS = 42, 6
#: Ratio between the values of neighbouring registers' ranks.
BASE = 1.02
#: Documents that one task compares with each other.
BLOCK_ROWS = 3000
#: Bytes of texts that are cut into shingles at once.
SLICE = 4 << 20
_ROW = "_row_number"

_FACTORS = (seeded(BANDS * ROWS, 31) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeded(BANDS * ROWS, 37) >> np.uint64(32)).astype(np.uint32)


def registers(own: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of 64-bit hashes: truncated logarithms of exponential minima."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    short = (own >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        part = short[at:at + 512, None] * _FACTORS
        part += _SHIFTS
        np.minimum(least, part.min(0), out=least)
    spaced = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of one set to others, from sketches and exact sizes."""
    over, under = (one > others).mean(1), (one < others).mean(1)
    u, v = size / (size + sizes), sizes / (size + sizes)
    low, high = np.zeros(len(sizes)), np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        a, b = chance(u - v * j), chance(v - u * j)
        return over * np.log(a) + under * np.log(b) + (1 - over - under) * np.log(np.maximum(1 - a - b, 1e-9))

    for _ in range(20):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    hashes, offsets = shingles(split_words(*text_bytes(column), NOT_WHITE), width)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.unique(hashes[a:b])


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Columns doc_id, n_shingles, print (a digest of the whole set) and bands (a hash for each)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = seeded(BANDS * ROWS, 41) | np.uint64(1)
        for batch in (rows for batch in batches for rows in byte_slices(batch, 1, SLICE)):
            sizes, prints, bands = [], [], []
            for own in _sets(batch.column(1), width):
                sizes.append(len(own))
                prints.append(np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)]).tobytes())
                keys = (registers(own).astype(np.uint64) + np.uint64(1)) * salt
                bands.append(mix(keys.reshape(BANDS, ROWS).sum(1, dtype=np.uint64)) if len(own) else keys[:0])
            lengths = np.concatenate([[0], np.cumsum([len(b) for b in bands])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()),
                                          pa.array(np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)))],
                ["doc_id", "n_shingles", "print", "bands"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_shingles long, print binary, bands array<bigint>")


def connect(edges: DataFrame) -> DataFrame:
    """Columns id and component, the smallest id that can be reached, for every id on an edge (a, b).

    Each round links the neighbours of an id to the smallest of them, first the larger ones,
    then the smaller ones, until every component is a star. Rounds grow with the logarithm of
    a component's size. Round results are checkpointed, so a lost executor costs one round.
    """
    use_configured_checkpoint_dir(edges.sparkSession)

    def star(e: DataFrame, larger: bool) -> DataFrame:
        """Links to the smallest of an id and its neighbours: all larger neighbours, or all smaller ones."""
        turned = e.union(e.select("b", "a")) if larger else e
        least = turned.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        linked = turned.join(least, "a")
        out = linked.where("b > a").select("b", "m") if larger else linked.select("b", "m").union(least.select("a", "m"))
        return out.toDF("a", "b").where("a != b").distinct()

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        edges = star(star(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.toDF("id", "component").union(roots)


def _verify(blocks: list[pd.DataFrame], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar documents of one block, or of two with each other."""
    rows = pd.concat(blocks, ignore_index=True)
    ids, sizes = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(len(rows), -1)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    group, links, done = np.arange(len(rows)), [], np.zeros(len(rows), bool)
    common = (sketches == np.median(sketches, 0).astype(np.uint16)).sum(1)
    while True:
        counts = np.bincount(group, minlength=len(rows))
        open_ = np.flatnonzero(~done & ((group != counts.argmax()) | (counts.max() == 1)))
        if not len(open_):
            return links
        at = open_[common[open_].argmax()]  # the one nearest to the middle joins the most
        done[at] = True
        others = np.flatnonzero((group != group[at]) & ~(done & (group != counts.argmax())))
        others = others[100 * np.minimum(sizes[others], sizes[at]) >= percent * np.maximum(sizes[others], sizes[at])]
        if not len(others):
            continue
        likely = estimate(sketches[at], sketches[others], sizes[at], sizes[others])
        slack = 5 * np.sqrt(percent / 100 * (1 - percent / 100) / sketches.shape[1])
        for other in others[likely >= percent / 100 - slack]:
            if group[other] == group[at]:
                continue
            place = np.minimum(np.searchsorted(sets[other], sets[at]), sizes[other] - 1)
            both = int((sets[other][place] == sets[at]).sum())
            if 100 * both >= percent * (sizes[at] + sizes[other] - both):
                links.append((int(ids[at]), int(ids[other])))
                group[group == group[other]] = group[at]


def similar_links(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links (a, b) between documents of the same candidate group (doc_id, component).

    A group of over ``BLOCK_ROWS`` documents is dealt into blocks, and each two blocks meet in a
    task of their own.
    """
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    members = candidates.join(sizes, "component").withColumn("own", block).withColumn("blocks", other)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for batch in batches for rows in byte_slices(batch, batch.schema.get_field_index("text"), SLICE)):
            own = list(_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "component", "own", "blocks")), pa.array([len(s) for s in own], pa.int64()),
                 pa.array([registers(s).tobytes() for s in own], pa.binary()),
                 pa.array([s.tobytes() for s in own], pa.binary())],
                ["doc_id", "component", "own", "blocks", "n", "sketch", "shingles"])

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_verify([rows], percent), columns=["a", "b"], dtype="int64")

    full = docs.select("doc_id", "text").join(members, "doc_id").mapInArrow(
        sets, "doc_id long, component long, own int, blocks array<int>, n long, sketch binary, shingles binary")
    full = full.withColumn("other", F.explode("blocks")).drop("blocks")
    full = full.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return full.groupBy("component", "low", "high").applyInPandas(verify, "a long, b long")


def group_similar(docs: DataFrame, width: int = 5, percent: int = SIMILARITY) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents are linked if their sets of ``width``-word shingles share ``percent`` of their
    union. One of fewer words has one shingle, all its words. A null or blank text has none and
    is linked with nothing. Rows that repeat a doc_id are one document if their texts are equal.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    sketch(docs, width).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    named = sketches.where("n_shingles > 0")
    classes = named.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    keys = named.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    near = keys.join(shared.select("band", "key", "a"), ["band", "key"]).select("a", F.col("doc_id").alias("b"))
    candidates = connect(near).withColumnRenamed("id", "doc_id")
    links = similar_links(docs, candidates, width, percent)
    groups = connect(links).toDF("first", "component")
    members = classes.join(groups, "first", "left").select(
        "print", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    grouped = named.join(members, ["print", "n_shingles"]).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document, by shingles of four words, and the one to keep."""
    groups = group_similar(read_table(spark, data_dir, "documents"), width=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = SIMILARITY) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id, with all its columns unchanged.

    Every row takes part on its own, also one that repeats a doc_id or has none; one without is
    kept only if its whole group has none. A null or blank text is a group of its own.
    """
    folder = new_run_dir(docs.sparkSession, "numbered_rows")
    docs.withColumn(_ROW, F.monotonically_increasing_id()).write.parquet(folder)  # stored, so that numbers never change
    rows = docs.sparkSession.read.parquet(folder)
    groups = group_similar(rows.select(F.col(_ROW).alias("doc_id"), "text"), width, percent)
    named = groups.select(F.col("doc_id").alias(_ROW), "component_id").join(rows.select(_ROW, "doc_id"), _ROW)
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", _ROW)).alias("first"))
    return rows.join(first.select(f"first.{_ROW}"), _ROW, "left_semi").drop(_ROW)
