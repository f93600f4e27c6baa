"""Vector searches against distances and products of all pairs, on small tables made up here."""

import numpy as np
import pytest

from cohortkit.llm import blocks, hard_negatives, nearest_neighbours

NAN, INF = float("nan"), float("inf")
ODD_VECTORS = [None, [], [1.0], [None, 1.0, 2.0], [NAN, 1.0, 2.0], [INF, 1.0, 2.0]]


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(nearest_neighbours, "BUCKET_VECTORS", 50)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_A_TIME", 20)


def _clusters(size, count, seed):
    """Vectors around a few centres, a third of them equal."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(12, size))
    points = centres[pick.integers(0, 12, count)] + 0.2 * pick.normal(size=(count, size))
    points[: count // 3] = points[0]
    return points


def test_neighbours_are_mostly_found(spark, small_blocks):
    points = _clusters(16, 1500, 1)
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket int")
    asked = [0, 7, *range(600, 1500, 30)]
    found = nearest_neighbours.nearest_neighbours(table.where(table.vec_id.isin(asked)), table, top=6).collect()
    hits = 0
    for query in asked:
        distances = np.sqrt(((points - points[query]) ** 2).sum(1))
        expected = [i for i in np.lexsort((np.arange(len(points)), distances)) if i != query][:6]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in got] == [1, 2, 3, 4, 5, 6]
        assert all(score == pytest.approx(distances[i], rel=1e-12, abs=0) for _, i, score in got)
        assert [(s, i) for _, i, s in got] == sorted((s, i) for _, i, s in got)
        hits += len({i for _, i, _ in got} & set(expected))
    assert hits >= 0.9 * 6 * len(asked)


def test_neighbours_of_odd_rows(spark):
    schema = "vec_id long, embedding array<double>"
    odd = spark.createDataFrame([*((i, v) for i, v in enumerate([*ODD_VECTORS, [0.0, 0.0, 0.0]])), (None, [1.0, 1.0, 1.0])], schema)
    assert nearest_neighbours.nearest_neighbours(odd, odd).isEmpty()
    good = spark.createDataFrame([(20, [1.0, 0.0, 0.0]), (21, [1.0, 2.0, 0.0]), (21, [1.0, 1.0, 0.0]), (22, [1.0, 1.0, 0.0])], schema)
    found = nearest_neighbours.nearest_neighbours(good.union(odd), good.union(odd)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found if r.query_id == 20] == [(20, 1, 21, 1.0), (20, 2, 22, 1.0)]
    assert nearest_neighbours.nearest_neighbours(good, good.limit(0)).isEmpty()


def _negatives_by_hand(vectors, labels, anchors):
    found = []
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(a, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(near[:5])]
    return found


@pytest.mark.parametrize("scale", [0, 3, 200])
def test_negatives_equal_products_of_all_pairs(spark, small_blocks, scale):
    # small scales give many equal scores, and zero nothing else
    vectors = np.floor(scale * _clusters(8, 700, 4))
    labels = np.random.default_rng(0).choice(4, 700, p=[0.7, 0.1, 0.1, 0.1])
    table = spark.createDataFrame([(i, v.tolist(), int(k), 0) for i, (v, k) in enumerate(zip(vectors, labels))],
                                  "vec_id long, vector array<double>, label int, place int")
    found = hard_negatives.hard_negatives(table.where("vec_id % 60 = 1"), table).collect()
    assert sorted(map(tuple, found)) == sorted(_negatives_by_hand(vectors, labels, range(1, 700, 60)))


def test_negatives_of_odd_rows(spark):
    schema = "vec_id long, vector array<double>, label int"
    odd = spark.createDataFrame([*((i, v, 1) for i, v in enumerate(ODD_VECTORS)), (8, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1)], schema)
    assert hard_negatives.hard_negatives(odd, odd).isEmpty()
    good = spark.createDataFrame([(20, [9.0, 0.0, 0.0], 1), (21, [9.0, 2.0, 0.0], 1), (22, [8.0, 1.0, 0.0], 2)], schema)
    rows = good.union(odd).union(good.where("vec_id = 22"))
    assert sorted(map(tuple, hard_negatives.hard_negatives(rows, rows).collect())) == [
        (20, 21, 1, 22, 81, 72), (20, 21, 2, 22, 81, 72), (21, 20, 1, 22, 81, 74), (21, 20, 2, 22, 81, 74)]
    assert hard_negatives.hard_negatives(good, good.limit(0)).isEmpty()
