import numpy as np
import pytest

from marketlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def exact(rows, queries, k):
    """Every query against every other row, ties to the smaller id."""
    found = {}
    for q, v in queries:
        scores = [(-float(np.dot(np.float64(np.float32(v)), np.float64(np.float32(x)))), i) for i, x in rows if i != q]
        found[q] = [i for _, i in sorted(scores)[:k]]
    return found


def by_query(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


@pytest.mark.parametrize("block,queries", [(1000, 1000), (37, 11)])
def test_small_tables_are_searched_exactly(spark, monkeypatch, block, queries):
    """Also over many blocks and parts of queries, whose keys must meet in the same partition."""
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERIES", queries)
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.standard_normal(8) * (1 + i % 3)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 240)]  # copies tie
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (None, rows[3][1]), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA).repartition(6)
    asked = [r for r in rows if r[0] % 5 == 0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = by_query(neighbours.nearest(table, table.where("vec_id % 5 = 0"), k=7))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {q: v for q, v in found.items() if q != 905} == exact(rows, asked, 7)


def test_recall_of_the_forest():
    rng = np.random.default_rng(3)
    table = rng.standard_normal((12_000, 64))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    forest = neighbours.Forest(table)
    true = np.argsort(-(table[:100] @ table.T), axis=1)[:, 1:21]
    found = list(forest.search(table[:100]))
    assert np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) >= 0.9
    assert np.mean([len(f) for f in found]) < len(table) / 2


def test_many_copies_of_a_vector_hide_no_neighbours(spark):
    rng = np.random.default_rng(4)
    table = rng.standard_normal((4000, 16)).astype(np.float32)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(table)] + [(i, table[0].tolist(), 0) for i in range(4000, 8000)]
    asked = [r for r in rows[1:1001] if np.dot(r[1], table[0]) < 0.4]  # the copies aren't among their nearest
    found = by_query(neighbours.nearest(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(asked, SCHEMA), k=10))
    scores = table @ table.T
    true = {q: np.argsort(-np.where(np.arange(4000) == q, -2, scores[q]))[:10] for q, *_ in asked}
    recall = [np.isin(true[q], found[q]).mean() for q in true]
    assert min(recall) >= 0.9


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(empty, empty).collect() == []
