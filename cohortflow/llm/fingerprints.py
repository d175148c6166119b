"""Groups documents whose SimHash fingerprints differ in at most two of 64 bits.

Pairs of fingerprints are found by multi-index hashing. A fingerprint is cut into two segments,
with a table of fingerprints by the value of each. If two fingerprints differ in two bits or
fewer, their first segments differ in one bit at most, or their second segments are equal. So a
fingerprint asks the first table for every value within one bit of its own and the second for its
own value, and the whole fingerprints of what it finds are compared.

Near copies crowd into few values of a segment. Those that meet in a crowded place are found
another way: fingerprints within two bits of each other have a neighbour in common, one bit or
less from either, and no value has more than 65 such neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortflow.llm.near_duplicates import connect
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import read_table

DISTANCE = 2
#: Fingerprints with the same segment from which on they count as a crowd.
CROWD = 200
SEED = 42
#: Bytes of a text that are cut into words at once.
BLOCK = 1 << 18

_WHITE = re.compile(rb"[\x20\x09-\x0D]")


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a block at a time."""
    at = 0
    while at < len(text):
        gap = _WHITE.search(text, at + BLOCK)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: str | None, width: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles, repeats included."""
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for words in _words((text or "").encode("utf-8", "replace").lower()):  # lower-cases A-Z only
        words = rest + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(0, dtype=np.int64)
        total, rest = total + len(hashes), words[max(0, len(words) - width + 1):]
    if not total and rest:
        return xxhash.xxh64_intdigest(b" ".join(rest), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Columns doc_id and fingerprint (its 64 bits as a long) of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, fingerprint long")


def _flips(value: Column, bits: range) -> Column:
    """The value itself and all that differ from it in one of ``bits``."""
    masks = [0, *(1 << b if b < 63 else -1 << 63 for b in bits)]
    return F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other; ``prints`` holds each one once.

    Every such pair is joined by a link or, where fingerprints crowd, by links over others that are
    as close to both.
    """
    value = F.col("fingerprint")
    first, second = F.shiftrightunsigned(value, 32), value.bitwiseAND(0xFFFFFFFF)
    table = prints.select("fingerprint", F.posexplode(F.array(first, second)).alias("segment", "key"))
    asked = prints.select("fingerprint", F.explode(F.concat(
        F.transform(_flips(first, range(32)), lambda k: F.struct(F.lit(0).alias("segment"), k.alias("key"))),
        F.array(F.struct(F.lit(1).alias("segment"), second.alias("key"))))).alias("at")).select("fingerprint", "at.*")
    place = ["segment", "key"]
    crowds = table.groupBy(*place).agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select(*place)
    apart = table.join(crowds, place, "left_anti").withColumnRenamed("fingerprint", "a").join(
        asked.withColumnRenamed("fingerprint", "b").hint("merge"), place)  # Spark would take 34 rows for one, and broadcast them
    apart = apart.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)).select("a", "b")
    crowded = asked.join(crowds, place, "left_semi").select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(_flips(value, range(64))).alias("centre")).groupBy("centre").agg(
        F.sort_array(F.collect_set("fingerprint")).alias("near")).where(F.size("near") > 1)
    return apart.union(around.select(F.col("near")[0], F.explode(F.slice("near", 2, 65)))).distinct()


def group_close(docs: DataFrame, width: int = 3) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links lead to.

    Shingles have ``width`` words; a text of fewer words has one, all its words. A null or blank
    text has the fingerprint zero, which takes part like any other. Rows that repeat a doc_id take
    part with each of their texts; one without a doc_id is in no group (null).
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    fingerprints(docs, width).write.parquet(f"{folder}/all")
    rows = spark.read.parquet(f"{folder}/all")
    rows.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    prints = spark.read.parquet(f"{folder}/distinct")
    links = close_pairs(prints.select("fingerprint"))
    named = links.join(prints.toDF("a", "first_a"), "a").join(prints.toDF("b", "first_b"), "b")
    groups = connect(named.select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))).toDF("first", "component")
    prints.join(groups, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")).write.parquet(f"{folder}/groups")
    found = rows.join(spark.read.parquet(f"{folder}/groups"), "fingerprint", "left")  # two stored tables: Spark splits a hot fingerprint
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def close_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of documents whose fingerprints are close."""
    return group_close(read_table(spark, data_dir, "documents"))
