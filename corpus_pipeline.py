"""Cleans a corpus of documents and encodes it for training, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; what it returns is stored as
Parquet and read again as the next stage's documents. Each of the first four drops documents
and leaves the columns of the others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import decontamination, language_id, merge_dropout, near_duplicates, toxicity
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import read_table


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language can't be told."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose nearest labelled examples are mostly toxic."""
    return toxicity.drop_toxic(docs, toxicity.index_of(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which passages of benchmark items make up a twentieth or more."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes what is left with merge-dropout: doc_id, n_pieces, ids and restored."""
    return merge_dropout.encode_documents(docs, merge_dropout.piece_model())


STAGES = [
    ("language", drop_unknown_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents table and returns the result of the last one."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
