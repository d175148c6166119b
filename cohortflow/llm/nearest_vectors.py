"""Finds the vectors nearest to query vectors by cosine with cross-polytope hashing.

Each table turns all vectors by a fast pseudo-rotation (random signs and a Hadamard transform,
three times) and puts them in the bucket of the nearest signed axis. A query looks in the
buckets of its several nearest axes in every table, and ranks all it finds there by the exact
cosine. Equal vectors are searched for once, with their smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortflow.sources.tables import read_table
from cohortflow.session import new_run_dir

NEIGHBOURS = 5
#: With 64 dimensions and neighbours at a cosine of 0.45, 12 tables and 10 axes find 99 of 100.
TABLES, PROBES = 12, 10
#: Cosines that agree to so many decimals are ties: the rest is rounding.
DIGITS = 12
#: Vectors and queries of a bucket that meet in one task; larger buckets are split.
BUCKET_ROWS, BUCKET_QUERIES = 20_000, 2_000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of the rows of ``x``, padded to a power of two."""
    size = 1 << max(x.shape[1] - 1, 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(1000 + table).choice((-1.0, 1.0), (3, size))
    for own in signs:
        x, half = x * own, 1
        while half < size:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each vector, table and bucket: columns bucket, id and vector."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            for table in range(tables):
                turned = rotate(x, table)
                both = np.concatenate([turned, -turned], 1)
                count = min(probes, both.shape[1])
                axes = np.argpartition(-both, count - 1, axis=1)[:, :count]
                rows = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((table << 20 | axes).reshape(-1)), batch.column(0).take(rows), batch.column(1).take(rows)],
                    ["bucket", "id", "vector"])

    return vectors.select("id", "vector").mapInArrow(work, "bucket long, id long, vector array<float>")


def _search(index: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """The ``k`` best of each bucket for each query: columns query, id and score."""
    stored, asked = _hashed(index, tables, 1), _hashed(queries, tables, probes)

    def parts(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    split = F.broadcast(parts(stored, BUCKET_ROWS, "rows").join(parts(asked, BUCKET_QUERIES, "asks"), "bucket"))
    own_row, own_ask = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("rows", "asks"))
    every_row, every_ask = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("rows", "asks"))
    stored = stored.join(split, "bucket").select("bucket", own_row.alias("r"), every_ask.alias("a"), "id", "vector")
    asked = asked.join(split, "bucket").select("bucket", every_row.alias("r"), own_ask.alias("a"), "id", "vector")

    def rank(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asks.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        x, q = (np.stack(d["vector"]).astype(np.float64) for d in (rows, asks))
        lengths, reaches = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
        near = np.round((q / reaches[:, None]) @ (x / lengths[:, None]).T, DIGITS)
        count, ids = min(k, len(x)), rows["id"].to_numpy()
        least = -np.partition(-near, count - 1, axis=1)[:, count - 1]
        best = np.empty((len(q), count), np.int64)
        for i, own in enumerate(near):  # of those equally near, the smallest ids
            at = np.flatnonzero(own >= least[i])
            best[i] = at[np.lexsort((ids[at], -own[at]))[:count]]
        score = (x[best] * q[:, None]).sum(2) / (lengths[best] * reaches[:, None])
        return pd.DataFrame({"query": np.repeat(asks["id"].to_numpy(), count), "id": ids[best].reshape(-1),
                             "score": score.reshape(-1)})

    keys = ("bucket", "r", "a")
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(rank, "query long, id long, score double")


def _first(df: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` best rows of each ``by``, nearest first, ties to the smaller id, with their rank."""
    order = Window.partitionBy(by).orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """Columns query_id, rank (from 1), vec_id and score, the exact cosine, for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition on it. Every other
    vector is a candidate. Vectors that are null, zero, hold null, NaN or infinite components, or
    differ in length from the most common one, take no part. A query that finds under ``k``
    others in its buckets looks in all buckets.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "nearest_vectors")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = vectors.where(finite & F.exists("embedding", lambda v: v != 0)).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("vector"), F.expr(is_query).alias("asks"))
    common = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("vector") == (common["n"] if common else 0))
    # only the k + 1 smallest ids of equal vectors can be among the k nearest of any query
    copies = sound.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(
        F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    copies.withColumn("id", F.col("ids")[0]).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    asking = sound.where("asks").select("vec_id", "vector").join(index.select("id", "vector"), "vector")
    asking.select(F.col("vec_id").alias("query_id"), "id").write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    wanted = index.join(queries.select("id").distinct(), "id", "left_semi").select("id", "vector")

    def found(asked: DataFrame, tables: int, probes: int) -> DataFrame:
        near = _search(index, asked, k + 1, tables, probes).groupBy("query", "id").agg(F.max("score").alias("score"))
        near = near.join(index.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
        return _first(near, "query", k + 1).drop("rank")

    found(wanted, tables, probes).write.parquet(f"{folder}/found")
    near = spark.read.parquet(f"{folder}/found")
    total = index.agg(F.sum(F.size("ids"))).first()[0] or 0
    full = near.groupBy("query").count().where(F.col("count") >= min(k + 1, total))
    few = wanted.join(full.select(F.col("query").alias("id")), "id", "left_anti")
    if not few.isEmpty():
        near = near.join(few.select(F.col("id").alias("query")), "query", "left_anti").unionByName(
            found(few, 1, 1 << 20))
    near = queries.join(near, queries["id"] == near["query"]).where("vec_id != query_id")
    return _first(near, "query_id", k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
