"""Streaming intake of stored student documents, with a quarantine for bad bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow.plans.documents import LOAD_STUDENT_DOCS_SQL
from cohortflow.session import new_run_dir
from cohortflow.sources.documents import TYPED_DOCUMENT, parse_documents, quarantined_documents, \
    typed_documents
from cohortflow.sources.store import path_exists
from cohortflow.streaming.common import run_until_caught_up, table_stream

QUARANTINE = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("body", T.StringType()),
                           T.StructField("stored_at", T.TimestampNTZType()),
                           T.StructField("reason", T.StringType())])


def start_document_intake(spark: SparkSession, source_dir: str, out_dir: str,
                          pattern: str | None = None) -> StreamingQuery:
    """Parses each batch of arriving documents into the typed and quarantine tables.

    Both tables get one folder per batch id, rewritten if the batch replays,
    so a restart neither drops nor repeats a document.
    """
    docs = table_stream(spark, source_dir, "student_docs", pattern)

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_documents(batch).checkpoint(eager=True)
        typed_documents(parsed).write.mode("overwrite").parquet(
            f"{out_dir}/documents/batch={batch_id:012d}")
        quarantined_documents(parsed).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id:012d}")

    return (docs.writeStream.foreachBatch(land)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/document_intake")
            .trigger(availableNow=True).start())


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows landed so far; none before the first arrival."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_document_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every well-formed document that has arrived."""
    out_dir = out_dir or new_run_dir(spark, "stream_document_intake")
    run_until_caught_up(start_document_intake(spark, data_dir, out_dir))
    return read_landed(spark, f"{out_dir}/documents", TYPED_DOCUMENT)

# Once every document has arrived, the typed rows equal the batch load.
STREAM_DOCUMENT_INTAKE_SQL = LOAD_STUDENT_DOCS_SQL

# The jobs of this module, each a function of (spark, data_dir).
JOBS = (
    "stream_document_intake",
)
