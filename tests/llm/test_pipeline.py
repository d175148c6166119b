"""The corpus pipeline on small tables made up for the test, odd and empty ones included."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "ne"], "bb": ["shu", "whe", "blo", "gri", "ploo"]}


def _tables(folder, texts):
    """Documents, some labelled as toxic, and a benchmark of one item."""
    os.makedirs(folder)
    labels = [(i, int("grobfurz" in (t or ""))) for i, (t, _) in enumerate(texts)]
    tables = {
        "documents": pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array([t for t, _ in texts], pa.string()),
                               "lang": pa.array([lang for _, lang in texts], pa.string()), "source": pa.array(["s"] * len(texts), pa.string()),
                               "n_chars": pa.array([len(t or "") for t, _ in texts], pa.int64())}),
        "labels": pa.table({"doc_id": pa.array([i for i, _ in labels], pa.int64()), "quality": pa.array([1] * len(labels), pa.int32()),
                            "toxic": pa.array([x for _, x in labels], pa.int32())}),
        "benchmark": pa.table({"item_id": pa.array(["q1"]), "text": pa.array([" ".join(f"item{i}" for i in range(20))])})}
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, scratch):
    rng = random.Random(8)

    def text(lang, *extra):
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(80)]
        return " ".join(words[:40] + list(extra) + words[40:])

    texts = [(text(lang), lang) for lang in ("aa", "bb") for _ in range(60)]
    texts += [(text("aa", *["grobfurz"] * 6), "aa") for _ in range(30)]  # a made-up insult
    first = len(texts)
    copied = text("bb")
    texts += [(copied, "bb"), (copied, "bb"), (copied + " end", "bb"), (text("aa", *(f"item{i}" for i in range(20))), "aa"),
              (None, None), ("", "aa"), ("123 ... 456", "bb")]
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, _tables(f"{scratch}/t", texts)).collect()}
    assert set(kept) == {*range(120), first}
    assert all(r["restored"] and r["n_pieces"] for r in kept.values())


@pytest.mark.parametrize("texts", [[], [(None, None), ("", "aa")]], ids=["empty", "blank"])
def test_tables_without_text_give_no_rows(spark, scratch, texts):
    assert corpus_pipeline.run(spark, _tables(f"{scratch}/t", texts)).count() == 0
