"""Fingerprints and their groups against plain versions, on small texts made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortflow.llm import fingerprints

DOCS = "doc_id long, text string, fingerprint string, component_id double"


def _plain_print(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints):
    """The smallest member of each one's group, by comparing all with all."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("crowd", [200, 2, 0])
def test_close_pairs_connect_what_an_all_pairs_search_does(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng, prints = random.Random(6), [0, 1, 2**64 - 1, 1 << 63, 3 << 62, 3 << 31, 7 << 31]
    for _ in range(12):  # chains and crowds of near fingerprints
        own = rng.getrandbits(64)
        for _ in range(12):
            prints.append(own)
            for _ in range(rng.randint(1, 4)):
                own ^= 1 << rng.randrange(64)
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    links = fingerprints.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    group = {p: p for p in prints}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {p: low if g == high else g for p, g in group.items()}
    expected = _plain_groups([p % 2**64 for p in prints])
    assert [group[p] for p in prints] == [prints[i] for i in expected]


def test_the_many_values_that_fingerprints_ask_for_are_not_broadcast(spark, scratch):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    plan = fingerprints.close_pairs(spark.read.parquet(f"{scratch}/prints"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin.*Inner", plan) and not re.search(r"BroadcastHashJoin.*Inner", plan)


def test_groups_of_odd_texts_and_copies(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 50)  # texts of several blocks
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé日", k=rng.randint(1, 9))) for _ in range(400)]
    long = " ".join(rng.choices(words, k=3000))
    texts = [long, None, "", " \n\t ", "One", "one two", "ONE  two\n", "one two three", long + " end", long.upper().replace("É", "é"),
             "x" * 5000, " ".join(rng.choices(words, k=30)), "a b a b a b a b", "\x00 \x1f \x85 　"]
    texts += [" ".join(rng.choices(words, k=40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "z", 0.5) for i, t in enumerate(texts)] + [(None, "one two", "z", 0.5), (0, long, "z", 0.5)], DOCS)
    found = fingerprints.group_close(docs).collect()
    prints = [_plain_print(t) for t in texts]
    expected = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, _plain_groups(prints), strict=True))}
    assert {tuple(r) for r in found if r["doc_id"] is not None} == expected
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert len(found) == len(texts) + 2


def test_no_documents_have_no_groups(spark):
    assert fingerprints.group_close(spark.createDataFrame([], DOCS)).count() == 0


def test_a_large_group_of_copies_stays_one_group(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("same old words again")).otherwise(
        F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), F.lit("b"), F.md5(F.col("id").cast("string")))).alias("text"))
    sizes = fingerprints.group_close(docs).groupBy("component_id").count()
    assert sizes.where("component_id = 1").first()["count"] == 13_333
