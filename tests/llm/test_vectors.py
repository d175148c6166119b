"""Hard negatives and vector codes against plain versions, on small vectors made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import hard_negatives, nearest_vectors, vector_codes
from cohortflow.llm.whole_vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector string"
NAN, INF = float("nan"), float("inf")


def _rows(vectors, labels):
    """Rows with further columns whose names the operators use too."""
    return [(i, v, label, "x", "y") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]


def _clustered(n, dims, labels=4, seed=3):
    """Vectors around a few centres; every eighth repeats another, some lie elsewhere."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 1, (5, dims))
    x = centres[draw.integers(0, 5, n)] + draw.normal(0, 0.05, (n, dims))
    x[::8] = x[1]
    x[5::9] = draw.normal(0, 1, (len(x[5::9]), dims))
    return x.astype(np.float32), draw.integers(0, labels, n).tolist()


ODD = [(900, None, 1, "x", "y"), (901, [1.0] * 8, None, "x", "y"), (902, [NAN] * 8, 1, "x", "y"), (903, [1.0, None] * 4, 1, "x", "y"),
       (904, [INF] + [0.0] * 7, 1, "x", "y"), (905, [1.0, 2.0], 1, "x", "y"), (906, [1e30] * 8, 1, "x", "y"), (907, [0.0] * 8, 2, "x", "y"),
       (None, [0.5] * 8, 2, "x", "y")]


def _plain_negatives(ids, x, labels, anchors):
    x, out = np.floor(256 * x.astype(np.float64)).astype(np.int64), []
    for a in anchors:
        at = ids.index(a)
        ranked = sorted(((-int(x[at] @ x[i]), ids[i], labels[i]) for i in range(len(ids)) if i != at))
        for p, positive, _ in [r for r in ranked if r[2] == labels[at]][:5]:
            fit = [(-s, i) for s, i, label in ranked if label != labels[at] and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(10_000, 2_000), (60, 7)], ids=["one block", "many blocks"])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    x, labels = _clustered(300, 8)
    rows = _rows(x.tolist(), labels)
    found = hard_negatives.mine(spark.createDataFrame(rows + rows[:40] + ODD, SCHEMA), "vec_id % 10 = 0")
    ids, every, own = [*range(300), 907], np.vstack([x, np.zeros((1, 8))]), [*labels, 2]
    expected = _plain_negatives(ids, every, own, range(0, 300, 10))
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_near_anchors_spare_exact_scores():
    draw = np.random.default_rng(1)
    centre = draw.integers(-200, 200, 16)
    anchors = centre + draw.integers(-2, 3, (50, 16))
    others = np.vstack([anchors, draw.integers(-200, 200, (2000, 16))])
    order, parents, edges = hard_negatives.spanning_tree(anchors)
    assert parents[0] == -1 and (parents[1:] < np.arange(1, 50)).all()
    asking = pa.table({"vector": anchors[order].tolist(), "parent": parents, "edge": edges})
    exact, scored = anchors[order] @ others.T, 0

    def asked(i, low, high):
        assert (low <= exact[i]).all() and (exact[i] <= high).all()
        return np.flatnonzero(high >= np.sort(low)[-5])

    for i, at, scores in hard_negatives.bounded_scores(pa.table({"vector": others.tolist()}), asking, asked):
        assert (scores == exact[i][at]).all()
        scored += len(at)
    assert scored < 0.2 * exact.size


def _plain_codes(x):
    x = np.floor(256 * x.astype(np.float64)).astype(np.int64)
    parts = x.reshape(len(x), 16, -1)
    books = [[p.tolist() for p in parts[:64, k]] for k in range(16)]

    def assign(k):
        return [min(range(len(books[k])), key=lambda e: (((p - np.array(books[k][e])) ** 2).sum(), e)) for p in parts[:, k]]

    for _ in range(2):
        for k in range(16):
            chosen = np.array(assign(k))
            books[k] = [(parts[chosen == e, k].sum(0) // (chosen == e).sum()).tolist() if (chosen == e).any() else own
                        for e, own in enumerate(books[k])]
    codes = np.array([assign(k) for k in range(16)]).T
    errors = [sum(((p - np.array(books[k][c[k]])) ** 2).sum() for k, p in enumerate(own)) for own, c in zip(parts, codes, strict=True)]
    return [bytes(c.tolist()).hex() for c in codes], errors, np.array(books)


def test_vector_codes_equal_a_plain_version(spark):
    x, labels = _clustered(240, 32)
    odd = [(i, v if v is None or len(v) == 2 else v * 4, label, s, t) for i, v, label, s, t in ODD if i not in (None, 901, 907)]
    codes, books = vector_codes.compress(spark.createDataFrame(_rows(x.tolist(), labels) + odd, SCHEMA))
    expected, errors, plain = _plain_codes(x)
    rows = sorted(codes.collect())
    assert [(r["vec_id"], r["label"], r["code"], r["error"]) for r in rows] == list(zip(range(240), labels, expected, errors, strict=True))
    assert (books == plain).all()
    restored = {r["vec_id"]: np.array(r["vector"]) for r in vector_codes.restore(codes, books).collect()}
    whole = np.floor(256 * x.astype(np.float64))
    assert [((whole[i] - restored[i]) ** 2).sum() for i in range(240)] == errors


def test_codes_of_few_and_of_no_vectors(spark):
    few = spark.createDataFrame(_rows([[0.1] * 5, [0.2] * 5, [0.2] * 5], [1, 1, None]), SCHEMA)
    codes, books = vector_codes.compress(few)
    assert books.shape == (16, 3, 1)  # five components are filled up to sixteen
    assert sorted((r["vec_id"], r["code"][:2], r["error"]) for r in codes.collect()) == [(0, "00", 0), (1, "01", 0), (2, "01", 0)]
    none = few.where("vec_id > 9")
    assert vector_codes.compress(none)[0].count() == 0
    assert hard_negatives.mine(none, "vec_id % 2 = 0").count() == 0
    assert hard_negatives.mine(few, "vec_id > 5").count() == 0


def test_whole_vectors_round_down(spark):
    rows = spark.createDataFrame(_rows([[-0.001, 0.999, 1.0]], [1]), SCHEMA)
    assert whole_vectors(rows).first()["vector"] == [-1, 255, 256]


def test_equally_near_vectors_come_by_their_ids(spark):
    draw = np.random.default_rng(4)
    own = draw.normal(0, 1, 16)
    rows = [(i, (own * (1 + i % 5)).tolist(), 0, "", "") for i in range(40)] + [(i, draw.normal(0, 1, 16).tolist(), 0, "", "") for i in range(40, 90)]
    found = nearest_vectors.nearest_neighbours(spark.createDataFrame(rows[::-1], SCHEMA), "vec_id IN (0, 7)")
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()) == [
        *((0, i, i) for i in range(1, 6)), *((7, i + 1, i) for i in range(5))]
