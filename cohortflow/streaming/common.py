"""Shared pieces of the streaming jobs: sources, the runner and upsert sinks.

Tables with a row per student append what a batch changes (``sources.appended``).
The two sinks here are for tables by day; like that one, they are safe when Spark
replays a micro-batch after a failure:

* ``upsert_partitions`` for large keyed tables: only the partitions a batch
  touches are rewritten (dynamic partition overwrite). The batch carries
  absolute values per key, so applying it twice gives the same table.
* ``upsert_batch`` for small tables: one folder per micro-batch
  (``batch-<id>``), each a full version, plus a ``_current`` pointer. Batch N
  is built from the newest version older than N, so a replay rebuilds the same
  folder instead of applying its rows twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.sources.store import file_system, read_current, write_text_file

VERSION_PREFIX = "batch-"


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files of ``table`` arriving in ``source_dir``.

    By default these are the single file or the folder of part files
    ``<table>.parquet``; a folder of arriving part files passes
    ``pattern="*.parquet"``. The table's own path is written as a glob because
    a stream accepts a single file only that way.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    else:
        source_dir = f"{source_dir.rstrip('/')}/{table}.parque[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish; re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


def previous_version(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """The newest complete version written by a batch before ``batch_id``."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        number = int(name[len(VERSION_PREFIX):])
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if number < batch_id and done and (best is None or number > best):
            best = number
    return None if best is None else _version_path(table_dir, best)


def write_batch_version(rows: DataFrame, table_dir: str, batch_id: int) -> str:
    path = _version_path(table_dir, batch_id)
    rows.write.mode("overwrite").parquet(path)
    write_text_file(rows.sparkSession, f"{table_dir.rstrip('/')}/_current", path)
    return path


def upsert_batch(rows: DataFrame, touched_keys: DataFrame, keys: Sequence[str], table_dir: str,
                 batch_id: int, schema: T.StructType) -> str:
    """New version = previous rows minus ``touched_keys``, plus ``rows``.

    ``touched_keys`` lists every key the batch decided (rows to keep or to
    drop); ``rows`` holds the ones present after the batch.
    """
    spark = rows.sparkSession
    base = previous_version(spark, table_dir, batch_id)
    if base is not None:
        old = spark.read.schema(schema).parquet(base)
        rows = old.join(touched_keys.select(*keys).distinct(), list(keys), "left_anti").unionByName(rows)
    return write_batch_version(rows.select(*schema.fieldNames()), table_dir, batch_id)


def read_versioned(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The current version of an upserted table (empty if no batch has run)."""
    current = read_current(spark, table_dir, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def upsert_partitions(changed: DataFrame, keys: Sequence[str], table_dir: str,
                      partition_cols: Sequence[str], schema: T.StructType, batch_id: int) -> None:
    """Replaces the rows of ``keys`` found in ``changed``, rewriting only touched partitions.

    For tables whose keys are only added or replaced, never removed. Only the
    partitions a batch touches are read, merged with the batch, and written
    back with dynamic partition overwrite, so untouched partitions are neither
    read nor rewritten.

    The merged rows are first written to a staging folder named by the stream
    and the batch id. An overwrite replaces a partition folder by deleting it and moving the
    new files in; if that is interrupted, the replayed batch finds its complete
    staging folder and writes it again rather than rebuilding from the
    half-replaced table. The staging folder is removed by the call that made it.
    """
    spark = changed.sparkSession
    columns = schema.fieldNames()
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "start"
    staging = f"{table_dir.rstrip('/')}_staging/{stream}/batch={batch_id:012d}"
    fs, _ = file_system(spark, staging)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    made_here = not fs.exists(jvm_path(f"{staging}/_SUCCESS"))
    if made_here:
        merged = changed.select(*columns)
        table_fs, root = file_system(spark, table_dir)
        if table_fs.exists(root):
            old = rows_in_touched_partitions(spark.read.schema(schema).parquet(table_dir).select(*columns),
                                             changed, partition_cols)
            merged = old.join(changed.select(*keys), list(keys), "left_anti").unionByName(merged)
        merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging).select(*columns)
    (staged.hint("rebalance", *partition_cols)  # large partitions go to several tasks
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(table_dir))
    if made_here:
        fs.delete(jvm_path(staging), True)


def rows_in_touched_partitions(table: DataFrame, changed: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows of ``table`` in the partitions ``changed`` touches.

    A literal list of the touched values lets Spark skip every other partition
    folder when listing files (a join on the partition columns would not: the
    batch side carries no filter to prune with). The list is as long as the
    list of folders that Spark makes for the table anyway.
    """
    touched = changed.select(*partition_cols).distinct().collect()
    if not touched:
        return table.limit(0)
    if len(partition_cols) == 1:
        col = partition_cols[0]
        return table.where(F.col(col).isin([r[0] for r in touched]))
    cond = None
    for r in touched:
        one = None
        for c in partition_cols:
            eq = F.col(c) == F.lit(r[c])
            one = eq if one is None else one & eq
        cond = one if cond is None else cond | one
    return table.where(cond)


def read_partitioned(spark: SparkSession, table_dir: str, schema: T.StructType,
                     columns: Sequence[str]) -> DataFrame:
    """Reads a table written by ``upsert_partitions`` (empty if nothing was written)."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(table_dir).select(*columns)
