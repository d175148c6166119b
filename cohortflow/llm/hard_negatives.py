"""Mines hard negatives: rows of another label that score a little lower than a positive does.

Scores are inner products of vectors of whole numbers. Anchors are dealt into blocks, and each
block is joined to a tree by its shortest edges. The scores of a parent anchor, plus or minus the
length of the edge times the length of the candidate, bound the child's scores. Only candidates whose
bounds reach into what is asked for (the best positives so far, or the window of a positive) are
scored exactly. Far apart anchors bound little, and then nearly all candidates are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortflow.llm.whole_vectors import matrix, whole_vectors
from cohortflow.operators.positions import with_position
from cohortflow.session import new_run_dir

#: Positives of each anchor, and negatives of each of those.
POSITIVES, NEGATIVES = 5, 3
#: A negative's score in percent of the positive's.
LOW, HIGH = 50, 95
#: Candidates and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 10_000, 2_000

_ANCHOR = "vec_id long, label long, vector array<int>, block int, place int, parent int, edge double"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of ``x`` in an order in which parents come first, their parents' places in it and edges.

    The tree has the least total length. Small subtrees come first, so that few parents wait for
    children at any time. The root's parent is -1.
    """
    n, at = len(x), 0
    gap, link, added, open_ = np.full(n, np.inf), np.full(n, -1), [0], np.ones(n, bool)
    open_[0] = False
    while len(added) < n:
        own = np.sqrt(((x - x[at]).astype(np.float64) ** 2).sum(1))
        closer = open_ & (own < gap)
        gap[closer], link[closer] = own[closer], at
        at = int(np.where(open_, gap, np.inf).argmin())
        open_[at] = False
        added.append(at)
    sizes, children = np.ones(n, np.int64), [[] for _ in range(n)]
    for row in added[:0:-1]:
        sizes[link[row]] += sizes[row]
        children[link[row]].append(row)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += sorted(children[order[-1]], key=lambda row: -sizes[row])
    order, place = np.array(order), np.zeros(n, np.int64)
    place[order] = np.arange(n)
    parents = np.where(link[order] < 0, -1, place[link[order]])
    return order, parents, np.where(parents < 0, 0.0, gap[order])


def _trees(anchors: DataFrame) -> DataFrame:
    """Anchors with their blocks and trees; those of one label stand together."""
    placed = with_position(anchors, ["label", "vec_id"], "position", 0)
    blocks = placed.select("vec_id", "label", "vector", F.floor(F.col("position") / BLOCK_ANCHORS).cast("int").alias("block"))

    def work(rows: pa.Table) -> pa.Table:
        order, parents, edges = spanning_tree(matrix(rows["vector"]))
        tree = {"place": pa.array(range(len(order)), pa.int32()), "parent": pa.array(parents, pa.int32()), "edge": pa.array(edges)}
        return pa.table(dict(zip(rows.column_names, rows.take(pa.array(order)).columns, strict=True)) | tree)

    return blocks.groupBy("block").applyInArrow(work, _ANCHOR)


def bounded_scores(candidates: pa.Table, anchors: pa.Table,
                   asked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places of the candidates that may count and their exact scores.

    ``asked`` gets the anchor's place and the bounds of all scores and says which to work out.
    """
    x, own = (matrix(t["vector"], np.float64) for t in (candidates, anchors))
    parents, edges = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
    lengths, reaches = np.sqrt((x * x).sum(1)), np.sqrt((own * own).sum(1))
    kind = np.float32 if lengths.max() * reaches.max() < 2**24 else np.float64  # no sum on the way is larger
    x, own, last, kept = x.astype(kind), own.astype(kind), {p: i for i, p in enumerate(parents.tolist())}, {}
    for i, parent in enumerate(parents.tolist()):
        high = reaches[i] * lengths * (1 + 1e-9) + 1  # more than rounding can add
        low = -high
        if parent >= 0:
            reach = edges[i] * lengths * (1 + 1e-9) + 1
            low, high = np.maximum(low, kept[parent][0] - reach), np.minimum(high, kept[parent][1] + reach)
            if last[parent] == i:
                del kept[parent]
        rows = asked(i, low, high)
        scores = (x[rows] @ own[i] if 4 * len(rows) < len(x) else (x @ own[i])[rows]).astype(np.float64)
        low[rows] = high[rows] = scores
        if i in last:
            kept[i] = low, high
        yield i, rows, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = at[scores >= np.partition(scores, -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _floor(low: np.ndarray, k: int) -> float:
    """A score that ``k`` candidates reach for certain, by their lower bounds."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def _same_label(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of the rows, sorted by label, and where each anchor's label starts and ends."""
    labels, own = rows["label"].to_numpy(), anchors["label"].to_numpy()
    return rows["vec_id"].to_numpy(), np.searchsorted(labels, own, "left"), np.searchsorted(labels, own, "right")


def _table(rows: list[tuple[int, int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Found candidates as a table: for each anchor and positive, the ids and scores."""
    counts = [len(r[3]) for r in rows]
    first = [np.repeat(np.array([r[i] for r in rows], np.int64), counts) for i in range(3)]
    rest = [np.concatenate([np.zeros(0, np.int64), *(r[i] for r in rows)]).astype(np.int64) for i in (3, 4)]
    return pa.table([*first, *rest], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _meet(rows: DataFrame, anchors: DataFrame, work: Callable[[pa.Table, pa.Table], list[tuple]]) -> DataFrame:
    """Runs ``work`` on every block of rows, sorted by label, with every block of anchors, in the order of their tree."""
    parts = -(-rows.count() // BLOCK_ROWS)
    blocks = (anchors.agg(F.max("block")).first()[0] or 0) + 1
    cut = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).cast("int"))
    cut = cut.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1))))

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        return _table(work(left.sort_by("label"), right.sort_by("place")) if left.num_rows and right.num_rows else [])

    return cut.groupBy("part", "block").cogroup(dealt.groupBy("part", "block")).applyInArrow(both, _FOUND)


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
         low: int = LOW, high: int = HIGH) -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is an SQL condition on vec_id. The
    positives of an anchor are the ``positives`` other rows of its label with the highest scores.
    For each, the ``negatives`` best rows of other labels follow whose score lies between ``low``
    and ``high`` percent of the positive's. Ties go to the smaller vec_id. Rows without a label or
    vec_id, and those that ``whole_vectors`` leaves out, take no part; rows that repeat a vec_id
    count once, with the smallest label and vector. An anchor without positives has no rows.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard_negatives")
    known = whole_vectors(vectors).where("label IS NOT NULL AND vec_id IS NOT NULL")
    known.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select(
        "vec_id", "row.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    _trees(rows.where(is_anchor)).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    def of_own_label(left: pa.Table, right: pa.Table) -> list[tuple]:
        ids, start, end = _same_label(left, right)
        asking, found = right["vec_id"].to_numpy(), []

        def asked(i: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            same = np.arange(start[i], end[i])
            same = same[ids[same] != asking[i]]
            return same[most[same] >= _floor(least[same], positives)]

        for i, at, scores in bounded_scores(left, right, asked):
            best = _best(ids[at], scores, positives)
            found.append((asking[i], 0, 0, ids[at][best], scores[best]))
        return found

    _first(_meet(rows, anchors, of_own_label), ["anchor_id"], positives).select(
        "anchor_id", F.struct(F.col("vec_id").alias("id"), "score").alias("positive")).write.parquet(f"{folder}/positives")
    known_positives = spark.read.parquet(f"{folder}/positives").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive").alias("positives"))

    def of_other_labels(left: pa.Table, right: pa.Table) -> list[tuple]:
        ids, start, end = _same_label(left, right)
        asking, found = right["vec_id"].to_numpy(), []
        # the lowest and the highest whole score in the window of each positive
        windows = [[(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in own or []]
                   for own in right["positives"].to_pylist()]

        def asked(i: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            reach = np.zeros(len(ids), bool)
            other = np.ones(len(ids), bool)
            other[start[i]:end[i]] = False
            for _, _, bottom, top in windows[i]:
                inside = least[other & (least >= bottom) & (most <= top)]
                reach |= (most >= max(bottom, _floor(inside, negatives))) & (least <= top)
            return np.flatnonzero(reach & other)

        for i, at, scores in bounded_scores(left, right, asked):
            for positive, score, bottom, top in windows[i]:
                inside = at[(scores >= bottom) & (scores <= top)]
                own = scores[(scores >= bottom) & (scores <= top)]
                best = _best(ids[inside], own, negatives)
                found.append((asking[i], positive, score, ids[inside][best], own[best]))
        return found

    found = _meet(rows, anchors.join(known_positives, "vec_id", "left"), of_other_labels)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
