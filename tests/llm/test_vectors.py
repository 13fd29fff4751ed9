"""Whitening, codes and search of embeddings against plain NumPy. All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from cohortlake.llm import mtree
from cohortlake.llm.covertree import CoverTree, squared_distances
from cohortlake.llm.top_products import top_products
from cohortlake.llm.vector_codes import encode
from cohortlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string, code int, _id long, score double"
ODD = [None, [], [0.5] * 3, [None] + [0.5] * 5, [math.nan] + [0.5] * 5, [0.5] * 5 + [-math.inf]]


def table(spark, vectors):
    rows = [(i, None if v is None else list(map(lambda c: None if c is None else float(c), v)), (None, 1, 1, 2)[i % 4], "clash", i, i, 0.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Vectors of six entries with odd ones, copies and many zeros among them."""
    rng = np.random.default_rng(3)
    plain = np.float32(rng.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 0.3).tolist()
    return [*plain[:200], *ODD, *plain[200:], *[plain[7]] * 60, *[[0.0] * 6] * 5, [-0.0] * 6]


def whole(vectors):
    keep = [i for i, v in enumerate(vectors) if v not in ODD]
    return np.array(keep), np.array([vectors[i] for i in keep])


def test_whitening_matches_a_full_eigendecomposition(spark, vectors):
    ids, x = whole(vectors)
    x = np.floor(256 * x)
    fit = np.unique(x + 0.0, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (x - fit.mean(0)) @ directions / np.sqrt(values)
    rows = whiten(table(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    assert rows.vec_id.tolist() == np.repeat(ids, 4).tolist() and rows.component.tolist() == [1, 2, 3, 4] * len(ids)
    found = rows.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(rows.explained[:4], values / np.linalg.eigvalsh(centred.T @ centred / len(fit)).sum())
    assert set(rows.n) == {len(fit)} and rows.identity_error.max() < 1e-9
    assert [int(d) for d in rows.deviation[::4]] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).astype(int).tolist()


def test_components_without_variance_are_left_out(spark):
    line = [[float(i), 2.0 * i, 1.0] for i in range(20)]
    assert {row.component for row in whiten(table(spark, line)).collect()} == {1}
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == whiten(table(spark, ODD[:2])).count() == whiten(table(spark, [])).count() == 0


def test_codes_match_plain_lloyd(spark, vectors):
    ids, x = whole(vectors)
    x = np.pad(np.floor(256 * x).astype(int), ((0, 0), (0, 2)))
    parts = np.hsplit(x, 4)
    books = [part[:16].copy() for part in parts]
    for _ in range(2):
        for part, book in zip(parts, books):
            nearest = squared_distances(part, book).argmin(1)
            for entry in np.unique(nearest):
                book[entry] = part[nearest == entry].sum(0) // (nearest == entry).sum()
    nearest = [squared_distances(part, book).argmin(1) for part, book in zip(parts, books)]
    errors = sum(((part - book[own]) ** 2).sum(1) for part, book, own in zip(parts, books, nearest))
    labels = [(None, 1, 1, 2)[i % 4] for i in ids]
    totals = {label: sum(int(e) for e, own in zip(errors, labels) if own == label) for label in labels}
    digest = hashlib.sha256(",".join(str(c) for book in books for c in book.ravel()).encode()).hexdigest()
    expected = [(i, "".join(f"{own[k]:02x}" for own in nearest), errors[k], totals[labels[k]], digest) for k, i in enumerate(ids)]
    found = encode(table(spark, vectors), parts=4, entries=16).orderBy("vec_id").collect()
    assert [tuple(row) for row in found] == expected


def test_few_and_no_vectors_have_codes(spark):
    rows = encode(table(spark, [[1.0] * 4, None, [1.0] * 4, [9.0] * 4]), parts=2).orderBy("vec_id").collect()
    assert [(row.vec_id, row.code, row.error) for row in rows] == [(0, "0000", 0), (2, "0000", 0), (3, "0202", 0)]
    assert encode(table(spark, ODD[:2])).count() == encode(table(spark, [])).count() == 0


def test_cover_trees_keep_their_promises():
    points = np.random.default_rng(1).integers(-90, 90, (3000, 3))
    tree = CoverTree.build(points)
    moved = points[tree.order]
    assert sorted(tree.order) == list(range(len(points)))
    for (first, end, child, last), radius in zip(tree.nodes, tree.radius):
        off = np.sqrt(((moved[first:end] - moved[first]) ** 2).sum(1))
        assert np.isclose(off.max(), radius)
        centres = moved[tree.nodes[child:last, 0]]
        if last > child:
            assert tree.nodes[child, 0] == first and tree.nodes[last - 1, 1] == end
            apart = squared_distances(centres, centres) + np.eye(len(centres)) * 1e9
            assert len(centres) < 2 or np.sqrt(apart.min()) > tree.radius[child:last].max() - 1e-9


def _highest(vectors, queries, count):
    ids, x = whole(vectors)
    x = np.floor(1024 * x)
    for query in queries:
        if query in ids:
            score = x @ x[ids == query][0]
            score[ids == query] = -np.inf
            order = np.lexsort((ids, -score))[: min(count, len(ids) - 1)]
            yield from ((query, rank, ids[i], score[i]) for rank, i in enumerate(order, 1))


def test_search_matches_all_products(spark, vectors):
    found = top_products(table(spark, vectors), table(spark, vectors).where("vec_id % 20 = 0"), count=7).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == list(_highest(vectors, range(0, len(vectors), 20), 7))


def test_small_pages_rule_out_most_products(monkeypatch):
    monkeypatch.setattr(mtree, "PAGE", 8)
    computed = []
    products = mtree.products
    rng = np.random.default_rng(5)
    x = np.unique((rng.normal(size=(12, 5))[rng.integers(0, 12, 3000)] * 1000 + rng.normal(size=(3000, 5)) * 10).astype(int), axis=0)
    tree = mtree.MTree.build(x)
    monkeypatch.setattr(mtree, "products", lambda a, b: computed.append(len(a) * len(b)) or products(a, b))
    best = mtree.Best(np.arange(40), 5)
    best.look_in(np.arange(len(x)), np.arange(len(x) + 1))
    tree.search(x[:40], best)
    scores = x[:40] @ x.T
    scores[np.arange(40), np.arange(40)] = np.iinfo(np.int64).min
    assert (best.scores == np.sort(scores, axis=1)[:, ::-1][:, :5]).all()
    assert sum(computed) < 40 * len(x) / 2


def test_search_in_few_and_no_rows(spark):
    few = table(spark, [[1.0, 0.0], [1.0, 0.0], None])
    assert [tuple(row) for row in top_products(few, few).orderBy("query_id").collect()] == [(0, 1, 1, 1 << 20), (1, 1, 0, 1 << 20)]
    assert top_products(table(spark, []), few).count() == top_products(few, table(spark, [])).count() == 0
