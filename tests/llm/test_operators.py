"""The operators on small rows made up for the tests: plain versions, round trips, odd and empty input."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import (decontamination, language_id, merge_dropout, near_duplicates, nearest_vectors, packed_ids, ppm,
                            quality, text, toxicity, warc)
from cohortflow.session import new_run_dir

DOCS = "doc_id long, text string, lang string, score double, contaminated string, ids string"
ODD = [None, "", " \n ", "a", "One two", "the cat sat on the mat " * 40, "the cat sat on the mat " * 40, "é ñ 日本 ▁ 😀 \x00",
       "x" * 70_000, "... !!! 123"]


def _docs(spark, texts):
    """Documents with further columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "en", 0.5, "no", "x") for i, t in enumerate(texts)], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def prose():
    """Two made-up languages and a few insults."""
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ra", "ne"], "bb": ["shu", "whe", "blo", "gri", "ploo"]}

    def text(lang, extra=()):
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(60)]
        for w in extra:
            words[rng.randrange(60)] = w
        return " ".join(words)

    return text


@pytest.mark.parametrize("texts", [ODD, []], ids=["odd", "empty"])
def test_every_operator_takes_odd_and_empty_tables(spark, texts):
    docs, n = _docs(spark, texts), len(texts)
    labels = spark.createDataFrame([(0, 1, 1), (5, 0, 0), (None, None, 1), (77, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "the cat sat on the mat the cat"), (None, None)], "item_id long, text string")
    folder = new_run_dir(spark, "odd")
    tokens = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = language_id.learn(docs)
    frames = [
        ppm.score_documents(docs, F.col("doc_id") % 2 == 0), packed_ids.read_ids(packed_ids.write_ids(docs, tokens, folder)),
        decontamination.find_contamination(docs, items), toxicity.score_toxicity(docs, toxicity.index_of(docs, labels)),
        near_duplicates.group_similar(docs), merge_dropout.encode_documents(docs, merge_dropout.piece_model()),
        language_id.identify(docs, model), quality.score_quality(docs, quality.learn(docs, labels))]
    for frame in frames:
        assert sorted(r["doc_id"] for r in frame.collect()) == list(range(n)), frame.columns
    for kept in (language_id.keep_identified(docs, model), toxicity.drop_toxic(docs, toxicity.index_of(docs, labels)),
                 near_duplicates.keep_one_of_each(docs), decontamination.drop_contaminated(docs, items)):
        assert kept.columns == docs.columns and kept.count() <= n


def _plain_ppm(training, text):
    order, seen = ppm.ORDER, collections.defaultdict(collections.Counter)

    def symbols(t):
        return bytes([ppm.START] * order) + t.lower().encode() + bytes([ppm.END])

    for t in training:
        s = symbols(t)
        for i in range(order, len(s)):
            for k in range(order + 1):
                seen[s[i - k:i]][s[i]] += 1
    total, s = 0.0, symbols(text)
    for i in range(order, len(s)):
        excluded = set()
        for k in range(order, -1, -1):
            left = {x: n for x, n in seen.get(s[i - k:i], {}).items() if x not in excluded}
            if s[i] in left:
                total += math.log10(left[s[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
                excluded |= set(left)
        else:
            total -= math.log10(ppm.SYMBOLS - len(excluded))
    return total


def test_partial_matching_equals_a_plain_version(spark, prose):
    texts = [prose("aa") for _ in range(12)] + ["", "zzz kato", "KATO é"]
    rows = {r["doc_id"]: r for r in ppm.score_documents(_docs(spark, texts), F.col("doc_id") >= 8).collect()}
    counts = collections.Counter(w for t in texts[:8] for w in [*_words(t), ""])
    total, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, t in enumerate(texts):
        tokens = [*_words(t), ""]
        assert rows[i]["score"] == pytest.approx(_plain_ppm(texts[:8], t))
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / below) for w in tokens))
        assert rows[i]["train_tokens"] == total


def test_sequences_seen_once_count_in_a_large_corpus(spark):
    rare, rng = "ßþð ðþß", random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_100_000)), rare, rare]
    rows = {r["doc_id"]: r["score"] for r in ppm.score_documents(_docs(spark, texts), F.col("doc_id") == 2).collect()}
    # the first byte is one of two that began a text, each later one the only one after its context
    assert rows[2] == pytest.approx(math.log10(1 / 4) + len(rare.encode()) * math.log10(1 / 2))


def test_a_frequent_word_has_one_row_per_batch_of_documents(tmp_path, monkeypatch):
    texts = ["the cat", "the the", None, "the end"] * 500
    monkeypatch.setattr(ppm, "BATCH_BYTES", sum(len(t or "") for t in texts) // 2)
    rows = pa.RecordBatch.from_pydict({"doc_id": range(2000), "text": texts, "held_out": [False, True, False, False] * 500})
    asked = [r for batch in ppm._ask(iter([rows]), str(tmp_path)) for r in batch.to_pylist() if r["key"] < 0]
    assert len(asked) == 2 * 4  # the, cat, end and the end of a text
    assert all(sorted(r["n"] for r in asked if r["batch"] == name) == [250, 250, 500, 750] for name in {r["batch"] for r in asked})


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**40, 2**63])
def test_packed_blocks_give_back_every_id(top):
    draw = np.random.default_rng(top % 97)
    for n in (0, 1, packed_ids.BLOCK, packed_ids.BLOCK + 1, 9000):
        ids = draw.integers(0, top, n, dtype=np.uint64)
        ids[:n // 3] = 0
        ids[-1:] = 2**64 - 1
        assert (packed_ids.unpack(*packed_ids.pack(ids), n) == ids).all()


def test_packed_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    texts = [*ODD, "it's 's  x,y .a b   c  ", "a  b , c",
             "a <|endoftext|> b", "x<|endoftext|>  <|endoftext|>y <|endo", "ftext|>"]
    found = packed_ids.read_ids(packed_ids.write_ids(_docs(spark, texts), file, new_run_dir(spark, "ids"))).collect()
    start = 0
    for row in sorted(found, key=lambda r: r["doc_id"]):
        ids = [*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_contamination_equals_a_plain_search(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abcd", k=rng.randint(0, 9)))) for i in range(6)]
    texts = [" ".join(rng.choices("abcdz", k=rng.randint(0, 40))) for _ in range(60)]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 12):  # one automaton, and several
        found = decontamination.find_contamination(_docs(spark, texts), table, window=4, block_bytes=block_bytes).collect()
        for row in found:
            words = texts[row["doc_id"]].split()
            hit, names = set(), set()
            for name, item in items:
                item = item.split()
                size = min(4, len(item))
                windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) in windows:
                        hit |= set(range(at, at + size))
                        names.add(str(name))
            assert (row["n_hit"], row["items"]) == (len(hit), sorted(names))
            assert row["clean_text"].split() == [w for i, w in enumerate(words) if i not in hit]


def test_automata_are_built_in_tasks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "Automaton", None)  # this process can't build any
    items = spark.createDataFrame([(i, f"w{i} x y z") for i in range(9)], "item_id long, text string")
    found = decontamination.find_contamination(_docs(spark, ["a w3 x y z b w7 x y z"]), items, window=4, block_bytes=20).first()
    assert (found["n_hit"], found["items"]) == (8, ["3", "7"])


def test_short_insults_count_too(spark, prose):
    insults = ["zq", "xob", "vu"]  # made up for the test
    docs = _docs(spark, [prose("aa", insults if i % 4 == 0 else ()) for i in range(160)] + [prose("aa", insults), prose("aa")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.index_of(docs, labels)).collect()}
    assert scores[160] > 0.5 > scores[161]


def test_toxicity_learns_insults_and_searches_exactly(spark, prose):
    texts = [prose("aa", ["scoundrel", "nitwit"] if i % 4 == 0 else ()) for i in range(240)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    index = toxicity.index_of(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, index).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(160, 240))
    dense = np.zeros((len(index.votes), len(index.terms)))
    for term, (rows, weights, _, _) in enumerate(index.postings):
        dense[rows, term] = weights
    places = np.arange(len(index.terms))[:3]
    _, near = toxicity.nearest(index, places, np.array([0.8, 0.5, 0.3])[:len(places)])
    assert np.allclose(near, np.sort(dense[:, places] @ [0.8, 0.5, 0.3][:len(places)])[::-1][:len(near)])


def test_near_duplicates_equal_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(9)
    texts = ODD[:7] + [" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(12)]
    for source in texts[7:15]:
        words = source.split()
        for _ in range(12):  # copies with a few words changed
            words[rng.randrange(80)] = rng.choice(["q", "r"])
            texts.append(" ".join(words))
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} for i, t in enumerate(texts) if (w := _words(t))}
    group = {i: i for i in range(len(texts))}
    for i in sets:
        for j in sets:
            if j < i and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    for block in (3000, 5):  # a group in one task, and in several
        monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
        found = near_duplicates.group_similar(_docs(spark, texts), width=4).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == group
        assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(sets.get(i, ())) for i in group}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = ("".join(f"{c}{i} " for i in range(30)) for c in "abcd")
    rows = [(None, one), (None, two), (7, two), (5, two), (3, three), (3, three), (3, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(one, None), (two, 5), (three, 3), (four, 3)]


def test_pieces_equal_the_library_and_restore_texts():
    from sentencepiece import SentencePieceProcessor
    codec = merge_dropout.Codec(merge_dropout.piece_model())
    plain = SentencePieceProcessor(model_file=merge_dropout.piece_model())
    texts = ["a  tokenizer merges", " pairs\nof pieces ", "Å 日本語 😀", "ab" * 90, ""]
    seen = set()
    for seed, dropout in ((0, 0.0), (1, 0.2), (2, 0.2), (2, 0.2)):
        ids, at = codec.encode(pa.array(texts), np.arange(len(texts)), seed, dropout)
        own = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        assert [codec.decode(i) if len(i) else "" for i in own] == texts
        if not dropout:
            assert [i.tolist() for i in own] == [plain.encode(t) for t in texts]
        seen.add(ids.tobytes())
    assert len(seen) == 3  # other seeds, other pieces; the same seed, the same pieces


def test_a_word_falls_into_many_pieces_within_a_document(monkeypatch):
    codec = merge_dropout.Codec(merge_dropout.piece_model())
    texts = pa.array(["tokenizer " * 300, "merges of 日本 pieces " * 30 + "ab" * 40])
    ids, at = codec.encode(texts, np.arange(2), 0, 0.1)
    assert len({p for p in codec.decode(ids[:at[1]]).split()}) == 1
    begins = [i for i in range(at[1]) if codec.decoded[ids[i]].startswith(b" ")] + [at[1]]
    assert len({tuple(ids[a:b]) for a, b in zip(begins, begins[1:])}) > 4
    monkeypatch.setattr(codec, "_changed", lambda which, *_: np.ones(len(which), bool))
    assert (codec.encode(texts, np.arange(2), 0, 0.1)[0] == ids).all()  # the same with no word reused


def test_languages_are_told_apart(spark, prose):
    texts = [prose("aa" if i % 2 else "bb") for i in range(80)] + ["123 !", None, "¿¡"]
    docs = _docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.learn(docs.where("doc_id < 40"))).collect()}
    assert all(found[i]["lang_pred"] == ("aa" if i % 2 else "bb") for i in range(40, 80))
    assert [found[i]["lang_pred"] for i in (80, 81, 82)] == ["und"] * 3
    code = language_id.codebook(20)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) > 10


def test_quality_tables_learn_features_and_pairs():
    draw = np.random.default_rng(1)
    x = draw.random((4000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no single feature tells
    model = quality.fit(x[:3000], y[:3000], np.ones(3000))
    assert ((quality.apply(model, x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_nearest_vectors_are_mostly_found_and_exactly_scored(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)).round(3)
    vectors[100:110] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    found = nearest_vectors.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        near = unit @ unit[query]
        near[query] = -2
        best = np.lexsort((np.arange(1500), -near.round(12)))[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], near[[r["vec_id"] for r in own]])
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 150
    few = nearest_vectors.nearest_neighbours(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>"), "true")
    assert few.count() == 6
    assert nearest_vectors.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_archives_give_back_every_page_in_chunks(spark):
    pages = [(1, "http://a\nb", "abc" * 1000), (2, None, None), (3, "é", ""), (4, "u", "abc" * 1000), (5, "u", "\r\n\r\nWARC/1.1 é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    manifest = warc.write_archives(warc.mark_revisits(table), new_run_dir(spark, "warc"))
    rows = collections.defaultdict(list)
    for r in warc.read_archives(manifest, chunk_bytes=700).collect():
        rows[r["record_id"]].append(r)
    for page, _, html in pages:
        own, payload = sorted(rows[page], key=lambda r: r["chunk"]), (html or "").encode()
        assert own[-1]["last"] and own[-1]["payload_bytes"] == len(payload)
        assert own[-1]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        later = {1: 4, 2: 3}.get(page)
        assert (own[0]["record_type"], own[0]["refers_to"]) == (("revisit", later) if later else ("response", None))
        assert later or b"".join(r["payload"] for r in own) == payload
    assert warc.mark_revisits(table, min_bytes=10).where("refers_to is not null").count() == 1


def test_long_words_fall_into_the_same_pieces_merged_together_or_one_by_one(monkeypatch):
    codec, rng = merge_dropout.codec(merge_dropout.piece_model()), random.Random(9)
    texts = pa.array(["".join(rng.choices("etaoinshrdlu0123456789é", k=rng.randint(1, 60))) for _ in range(200)] + ["the", None])
    keys = np.arange(len(texts))
    for dropout in (0.0, 0.3):
        together = codec.encode(texts, keys, 5, dropout)
        monkeypatch.setattr(merge_dropout, "LONG", 0)
        alone = codec.encode(texts, keys, 5, dropout)
        monkeypatch.undo()
        assert (together[0] == alone[0]).all() and (together[1] == alone[1]).all()


def test_slices_hold_all_rows():
    batch = pa.RecordBatch.from_pydict({"i": range(8), "t": ["aa", None, "", "b" * 30, "c", "dd", "", "e" * 5]})
    cut = list(text.byte_slices(batch, 1, 5))
    assert [s.column(0).to_pylist() for s in cut] == [[0, 1, 2], [3], [4, 5, 6], [7]]
    assert list(text.byte_slices(batch.slice(0, 0), 1, 5)) == []


def test_encoding_a_large_batch_needs_little_memory():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(30_000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(800)]
    docs, model = mock.Mock(), merge_dropout.piece_model()
    merge_dropout.encode_documents(docs, model)
    work = docs.select.return_value.mapInArrow.call_args.args[0]
    merge_dropout.codec(model)
    tracemalloc.start()
    try:
        restored = [r for out in work(iter([pa.record_batch({"doc_id": range(800), "text": texts})])) for r in out["restored"].to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert restored == [True] * 800
    assert peak < 80e6  # the batch has 5 MB of text
